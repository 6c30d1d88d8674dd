"""Periodic runs against a search of every period, on words made to repeat."""

from __future__ import annotations

import random

import numpy as np
import pytest

from eventlake.llm import periodic_runs


def _runs(words, least=6, periods=4):
    """Every stretch with each period, longest periods last; the first of equal stretches counts."""
    found = {}
    for period in range(1, len(words) // periods + 1):
        start = 0
        for at in range(period, len(words) + 1):
            if at == len(words) or words[at] != words[at - period]:
                if at - start >= max(least, periods * period):
                    found.setdefault((start, at - start), period)
                start = at - period + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def _collapse(words, runs):
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def _repetitive_texts(seed):
    """Made-up texts of few words with runs inside, next to and across each other."""
    pick = random.Random(seed)
    texts = [None, "", " \n", "one", "a " * 6, "a " * 5, "ab " * 4000, "x y\n" * 900 + "z " * 700]
    for _ in range(300):
        words = []
        while len(words) < pick.choice([5, 40, 300]):
            part = pick.choices(pick.choice(["a", "ab", "abc", "a b c É 日本".split()]), k=pick.randint(1, 12))
            words += part * pick.choice([1, 1, 2, 4, 5, 9])
        texts.append(pick.choice(["", "\t"]) + pick.choice([" ", "\n ", "\x0b"]).join(words))
    return texts


def test_runs_and_collapsed_texts_match_a_plain_search(spark):
    texts = _repetitive_texts(1)
    docs = spark.createDataFrame([(i % 200, t, "clash") for i, t in enumerate(texts)], "doc_id int, text string, runs string").coalesce(1)
    got = periodic_runs.find_runs(docs).collect()
    assert [r.doc_id for r in got] == [i % 200 for i in range(len(texts))]
    for text, row in zip(texts, got, strict=True):
        words = (text or "").split()
        assert [tuple(r) for r in row.runs] == _runs(words), text
        assert row.collapsed == _collapse(words, [tuple(r) for r in row.runs])


def test_extensions_match_a_comparison_word_by_word():
    pick = np.random.default_rng(2)
    sequence = np.append(np.repeat(pick.integers(0, 2, 300), pick.integers(1, 5, 300)), 9)
    found = periodic_runs.Extensions(sequence)
    a, b = pick.integers(0, len(sequence), (2, 3000))
    a, b = a[a != b], b[a != b]
    for x, y, common in zip(a, b, found.between(a, b), strict=True):
        n = 0
        while max(x, y) + n < len(sequence) and sequence[x + n] == sequence[y + n]:
            n += 1
        assert common == n


def test_the_summary_names_the_longest_run_and_an_empty_table_gives_none(spark):
    docs = spark.createDataFrame([(1, "a b " * 4 + "c " * 8), (2, "plain")], "doc_id long, text string")
    first, second = periodic_runs.summarise_runs(docs).orderBy("doc_id").collect()
    assert tuple(first)[:6] == (1, 2, 0, 8, 2, 4000)
    assert tuple(second)[:6] == (2, 0, None, None, None, None)
    assert periodic_runs.summarise_runs(docs.limit(0)).count() == 0


def test_short_runs_are_refused(spark):
    with pytest.raises(ValueError, match="three"):
        periodic_runs.find_runs(spark.createDataFrame([], "doc_id long, text string"), periods=2)
