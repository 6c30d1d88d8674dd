"""Collocations against counting every phrase in one dictionary."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from eventlake.llm import collocations
from eventlake.llm.text import text_blocks

SCHEMA = "doc_id long, text string, lang string, phrase string"


def _plain(rows, least, share, top):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, times in counts.items():
        phrases = {p: a for p, a in times.items() if len(p) > 1 and a >= least}
        held = {q for p, a in phrases.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= share * times[q]}
        scored = []
        for p, a in phrases.items():
            if p not in held:
                score, k = min((1_000_000 * a * a // (times[p[:k]] * times[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), times[p[:k]], times[p[k:]]))
        ranked = enumerate(sorted(scored)[:top], 1)
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in ranked]
    return sorted(out)


def _rows():
    """Made-up prose of few words, a third of it one pair, in three languages; odd texts among it."""
    pick = random.Random(4)
    words = ["the", "The", "of", "é", "日本", "x-y", "\x00", "\x1cq", "A,", "b.", "c\n", "d\t", "e!f"]
    texts = [" ".join(pick.choice([pick.choice(words), pick.choice(words), "very good"]) for _ in range(pick.randint(1, 60))) for _ in range(300)]
    texts += [None, "", "\n", "alone", texts[0], "ha " * 3000]
    return [(i, t, pick.choice(["en", "de", None]), "clash") for i, t in enumerate(texts)]


@pytest.mark.parametrize(("least", "share", "top"), [(10, 50, 2000), (2, 30, 7)])
def test_phrases_match_a_plain_count(spark, monkeypatch, least, share, top):
    # Small blocks and ranges, so that many automata are united.
    for name, size in (("BLOCK_BYTES", 700), ("RANGE_BYTES", 5000)):
        monkeypatch.setattr(collocations, name, size)
    rows = _rows()
    got = collocations.find_collocations(spark, spark.createDataFrame(rows, SCHEMA), least, share, top)
    assert sorted(map(tuple, got.collect())) == _plain(rows, least, share, top)


def test_an_empty_table_has_no_collocations(spark):
    assert collocations.find_collocations(spark, spark.createDataFrame([], SCHEMA)).collect() == []


def test_automata_united_step_by_step_equal_one_of_all_texts():
    texts = pa.array([t for _, t, _, _ in _rows()], pa.string())
    (whole,) = (collocations.Automaton.of_texts(b) for b in text_blocks(texts, 1 << 30))
    united = []
    for block in text_blocks(texts, 2000):
        for row in collocations.Automaton.of_texts(block).by_range(1).to_pylist():
            united = [collocations.Automaton.unite([*united, collocations.Automaton.unpack([row])])]

    def paths(automaton):
        phrases, _, weights = automaton.heavy_paths(1)
        return dict(zip(phrases, weights.tolist(), strict=True))

    assert paths(united[0]) == paths(whole)
