"""Corpus operators against brute-force versions on small rows, odd ones included."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from eventlake.llm import bpe, decontaminate, licenses, line_dedup, near_dup, quality, scoring, shards, substring_dedup, url_filter

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORD = "[^\x20\x09-\x0D]+"


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _texts() -> list[str | None]:
    """Invented prose with copies, near-copies, shared lines and passages, and odd rows."""
    pick = random.Random(5)
    vocabulary = ["".join(pick.choices("abcdeéfgh", k=pick.randint(1, 9))) for _ in range(300)]
    prose = [" ".join(pick.choices(vocabulary, k=pick.randint(60, 200))) for _ in range(25)]
    near = [" ".join(w if pick.random() > 0.01 else "changed" for w in prose[0].split()) for _ in range(8)]
    shared = [f"A footer that all pages share\t\n{p}\n{prose[1][:260]}\n a FOOTER that all pages share" for p in prose[2:8]]
    long = " ".join(pick.choices(vocabulary, k=20_000))
    return [*prose, *near, *shared, prose[3], prose[3], None, "", " \n\n", "one", "É é E e", "to be " * 150, long,
            f"{prose[4]} Licensed under the Apache License, Version 2.0. {prose[5]}"]


@pytest.fixture(scope="module")
def rows():
    return [(i, t, "en" if i % 3 else None, f"host{i % 4}" if i % 5 else None, len(t or "")) for i, t in enumerate(_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_strings_leave_every_text(spark, docs, empty, rows):
    texts = {i: (t or "").encode() for i, t, *_ in rows}
    windows = Counter(t[i : i + 200] for t in texts.values() for i in range(len(t) - 199))
    for r in substring_dedup.remove_repeats(spark, docs).collect():
        text = texts[r.doc_id]
        gone = bytearray(len(text))
        for i in range(len(text) - 199):
            if windows[text[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        assert r.remaining == bytes(b for b, g in zip(text, gone, strict=True) if not g)
        assert (r.n_removed, r.n_spans) == (sum(gone), len(re.findall(b"\1+", bytes(gone))))
    assert substring_dedup.remove_repeats(spark, empty).count() == 0


def test_encoding_matches_the_tokenizers_library(docs, empty, rows):
    from tokenizers import Tokenizer

    path = bpe.default_vocabulary()
    library = Tokenizer.from_file(path)
    found = {r.doc_id: r for r in bpe.decode(bpe.encode(docs, path), path).collect()}
    for i, text, *_ in rows:
        wanted = library.encode(text or "", add_special_tokens=False).ids
        assert found[i].ids == wanted
        assert found[i].decoded == library.decode(wanted, skip_special_tokens=False)
    assert bpe.encode(empty, path).count() == 0


def test_every_kind_of_character_is_encoded_as_by_the_library():
    from tokenizers import Tokenizer

    path = bpe.default_vocabulary()
    codec, library = bpe.WordBpe(path), Tokenizer.from_file(path)
    newer = [0x1C89, 0xA7CB, 0x10D50, 0x10D70, 0x13460, 0x16EA0, 0x1E5F1, 0x323B0, 0x3FFFF]
    for code in [*range(0x80, 0xD800, 7), *range(0xE000, 0x20000, 31), *newer]:
        text = f"Don't a{chr(code)}B{chr(code)} 12"
        assert np.frombuffer(codec.encode(text), np.int32).tolist() == library.encode(text, add_special_tokens=False).ids, hex(code)


def test_shared_lines_stay_in_the_last_document(spark, docs, empty, rows):
    key = lambda line: _lower(line.strip(" \t\n\x0b\x0c\r"))
    holders: dict[str, set] = {}
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    dropped = 0
    for r in line_dedup.drop_shared_lines(spark, docs).collect():
        text = rows[r.doc_id][1]
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or r.doc_id == max(holders[key(x)])]
        assert (r.n_lines, r.n_dropped) == (len(lines), len(lines) - len(kept))
        assert r.text == (text if text is None else "\n".join(kept))
        dropped += r.n_dropped
    assert dropped > 0
    assert line_dedup.drop_shared_lines(spark, empty).count() == 0


def test_url_rules(spark):
    urls = ["http://a.example.com/en/x", "https://WWW.example.com/en/?q=1", "http://shop.net/fr/1", "http://com", "no address",
            None, "ftp://x.org/a?ref=b", "http://x.org/login", "http://net.org/es/", "http://example.com/en/", "http://example.com/en/"]
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    found = {r.page_id: r for r in url_filter.judge_urls(spark, pages, [*url_filter.HOST_RULES, *url_filter.COMMON_PATTERNS]).collect()}
    rules = [found[i].rule for i in range(len(urls))]
    assert rules == ["example.com/en/", "www.example.com/en/", "net/fr/", None, None, None, None, None, None, "example.com/en/", "example.com/en/"]
    assert [found[i].verdict for i in range(9)] == ["block", "allow", "block", "allow", "allow", "allow", "block", "block", "allow"]
    assert (found[1].host, found[1].path, found[5].host) == ("www.example.com", "/en/", "")


def test_near_duplicate_groups(spark, docs, empty, rows):
    sets = {}
    for i, text, *_ in rows:
        w = re.findall(WORD, _lower(text))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 85 * (len(sets[a]) + len(sets[b]) - common):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_dup.group_near_duplicates(spark, docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}
    assert near_dup.group_near_duplicates(spark, empty).count() == 0


def test_pipeline_keeps_one_of_documents_alike_by_four_fifths(spark):
    import corpus_pipeline

    words = [f"w{i}" for i in range(204)]
    changed = [*words[:180], *(f"other{i}" for i in range(24))]  # 176 of 224 shingles shared, 0.786
    closer = [*words[:183], *(f"new{i}" for i in range(21))]  # 179 of 221 shingles shared, 0.81
    apart = [f"{w}x" for w in changed]
    texts = [words, closer, [f"{w}x" for w in words], apart]
    docs = spark.createDataFrame([(i, " ".join(t), "en", "host", 0) for i, t in enumerate(texts)], SCHEMA)
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_alike(spark, docs, "").collect()) == [0, 2, 3]
    assert (near_dup.signature_length(85), near_dup.fine_distance(85)) == (32, 118)
    assert near_dup.signature_length(80) > 32 and near_dup.fine_distance(80) > 118


def test_quality_measures_and_verdicts(spark, docs, empty, rows):
    for r in quality.judge(spark, docs).collect():
        text = rows[r.doc_id][1] or ""
        w = re.findall(WORD, text)
        runs = Counter(zip(w, w[1:], w[2:], strict=False))
        covered = {k + j for k in range(len(w) - 2) if runs[tuple(w[k : k + 3])] > 1 for j in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
        assert r.base_failed == (len(w) < 50 or 100 * len(covered) > 50 * len(w))
        assert r.kept == (not r.base_failed and not r.failed_rules)
    assert quality.judge(spark, empty).count() == 0


def test_shards_are_even_and_numbered_without_gaps(spark, docs, empty, rows):
    found = shards.shard(spark, docs, shards=4).toPandas()
    assert len(found) == len(rows)
    for _, own in found.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))
    assert all(zlib.crc32((rows[i][1] or "").encode()) == c for i, c in zip(found.doc_id, found.text_crc32, strict=True))
    even = spark.range(1000).selectExpr("id AS doc_id", "repeat('x', 99) AS text", "'en' AS lang")
    assert set(shards.shard(spark, even, target_bytes=25_000).groupBy("shard").sum("size").toPandas()["sum(size)"]) == {25_000}
    assert shards.shard(spark, empty).count() == 0


def test_benchmark_phrases(spark, docs, empty, rows):
    split = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", _lower(t))
    items = [(1, " ".join(rows[2][1].split()[5:30])), (2, "É é e"), (3, None), (4, "not in any text at all, this one"), (5, rows[7][1])]
    found = {r.doc_id: r for r in decontaminate.contamination(spark, docs, spark.createDataFrame(items, "item_id int, text string")).collect()}
    for i, text, *_ in rows:
        w, hit, seen = split(text), set(), set()
        for item, passage in items:
            p = split(passage)
            for k in range(max(1, len(p) - 9) if p else 0):
                window = p[k : k + 10]
                for at in range(len(w) - len(window) + 1):
                    if w[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        seen.add(str(item))
        assert (found[i].n_words, found[i].n_hit, found[i].items) == (len(w), len(hit), sorted(seen))
    assert decontaminate.contamination(spark, empty, spark.createDataFrame(items, "item_id int, text string")).count() == 0


def test_license_notices(docs, empty, rows):
    found = licenses.scan_licenses(docs).collect()
    assert [(r.license, r.coverage) for r in found] == [("Apache-2.0", 1.0)]
    assert rows[found[0].doc_id][1][found[0].start : found[0].end] == found[0].notice
    assert licenses.align([1, 2, 3, 4], [0] * licenses.BAND + [1, 9, 2, 4])[0] == 3
    assert licenses.scan_licenses(empty).count() == 0


def test_licenses_of_one_family_are_told_apart(spark):
    named = {"GNU Lesser General Public License, version 3": "LGPL-3.0", "GNU General Public License, version 2": "GPL-2.0",
             "GNU Affero General Public License, version 3": "AGPL-3.0", "GNU General Public License, version 7": None}
    short = [(f"It is licensed under the {name}.", spdx) for name, spdx in named.items()]
    short += [("Licensed under CC BY-SA 4.0.", "CC-BY-SA-4.0"), ("Licensed under the ISC License.", "ISC")]
    full = [(text, spdx) for spdx, text in licenses.NOTICES if len(text) > 400]
    assert {"BSD-2-Clause", "BSD-3-Clause", "ISC", "LGPL-2.1", "AGPL-3.0", "GPL-2.0", "CC0-1.0", "Unlicense"} <= {s for _, s in full}
    texts = spark.createDataFrame([(i, f"Some prose. {t}\nMore prose.") for i, (t, _) in enumerate(short + full)], "doc_id int, text string")
    found = sorted((r.doc_id, r.license, r.coverage) for r in licenses.scan_licenses(texts).collect())
    assert found == [(i, spdx, 1.0) for i, (_, spdx) in enumerate(short + full) if spdx]


def test_language_model_scores(docs, empty, rows):
    texts = {i: [*re.findall(WORD, _lower(t)), None] for i, t, *_ in rows}
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in texts}
    counts = Counter(w for i, t in texts.items() if not held[i] for w in t)
    pairs = Counter(p for i, t in texts.items() if not held[i] for p in zip([None, *t[:-1]], t, strict=True))
    total, m = sum(counts.values()) + 0.1 * (len(counts) + 1), scoring.STRENGTH
    for r in scoring.score(docs).collect():
        text = texts[r.doc_id]
        assert (r.held_out, r.n_tokens) == (held[r.doc_id], len(text))
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / total) for w in text))
        exact = sum(math.log10((pairs[u, w] + m * (counts[w] + 0.1) / total) / (counts[u] + m)) for u, w in zip([None, *text[:-1]], text, strict=True))
        assert abs(r.score - exact) / len(text) < 0.01  # gains are kept in 256 steps
    assert scoring.score(empty).count() == 0


def test_digest_of_shared_lines_matches_sql(spark, tables):
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{tables}/documents.parquet')")
    wanted = set(con.execute(line_dedup.SHARED_LINES_SQL).fetchall())
    assert {tuple(r) for r in line_dedup.dedup_document_lines(spark, tables).collect()} == wanted
    assert hashlib.sha256(b"").hexdigest() not in {r[0] for r in wanted}


def test_pipeline_keeps_columns_and_clean_documents(spark, odd_tables):
    import corpus_pipeline

    docs = spark.read.parquet(f"{odd_tables}/documents.parquet")
    left = corpus_pipeline.keep_good(spark, docs, odd_tables)
    assert left.schema == docs.schema
    assert 0 < left.count() < docs.count()


def test_pipeline_tasks_hold_one_vocabulary_each(spark, docs, rows):
    import corpus_pipeline

    tokens = corpus_pipeline.tokenize(spark, docs, "")
    assert tokens._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert tokens.count() == len(rows)


def test_encoding_and_decoding_share_one_worker(spark, docs, tables):
    digests = bpe.encode_documents(spark, tables)
    assert digests._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    path = bpe.default_vocabulary()
    apart = bpe.decode(bpe.encode(docs, path), path)
    together = bpe.encode_and_decode(docs, path)
    assert together.schema == apart.schema
    assert sorted(together.collect(), key=repr) == sorted(apart.collect(), key=repr)


def test_few_words_are_remembered(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 10)
    codec = bpe.WordBpe(bpe.default_vocabulary())
    words = [chr(97 + i) * 3 for i in range(26)]
    first = codec.encode(" ".join(words))
    assert len(codec.words) <= 10 and len(codec.words.older) <= 10
    assert codec.encode(" ".join(words)) == first == b"".join(map(codec.encode, words))
    codec.encode("(zzz), " + "long" * 100)
    assert not {"(zzz),", "long" * 100} & (codec.words.keys() | codec.words.older.keys())


def test_the_library_is_loaded_only_for_texts_that_need_it():
    codec = bpe.WordBpe(bpe.default_vocabulary())
    codec.encode("Plain words, été")
    assert "library" not in vars(codec)


def test_host_rules_never_match_inside_a_query_or_fragment(spark):
    urls = ["http://x.org?u=www.net/es/", "http://foo.net?x=a.com/", "http://x.org#a.net/fr/", "http://a.net/es/?b"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(spark, pages, list(url_filter.HOST_RULES)).collect()}
    assert found == {0: (None, "allow"), 1: (None, "allow"), 2: (None, "allow"), 3: ("net/es/", "block")}


def test_an_item_with_two_texts_is_listed_once(spark):
    passages = [" ".join(f"{p}{i}" for i in range(12)) for p in "ab"]
    docs = spark.createDataFrame([(1, " and ".join(passages))], "doc_id long, text string")
    items = spark.createDataFrame([(7, p) for p in passages], "item_id int, text string")
    (found,) = decontaminate.contamination(spark, docs, items).collect()
    assert (found["items"], found.n_hit, found.n_near) == (["7"], 24, 0)


def test_scoring_sends_about_as_much_to_many_shards_as_to_few():
    pick = random.Random(8)
    texts = [" ".join(pick.choices([f"w{i}" for i in range(20_000)], k=300)) for _ in range(1000)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(1000)), "text": texts, "held_out": [False] * 1000})
    counts = scoring.Counts(300_000, 20_000, np.zeros(0, np.uint64), np.zeros(0, np.int64))

    def moved(shards):
        """Bytes sent to the shards and bytes that come back."""
        packed = [r for b in scoring._pack(shards, counts.hot, iter([batch])) for r in b.to_pylist()]
        packed = pa.RecordBatch.from_pylist(sorted(packed, key=lambda r: r["shard"]))
        return packed.nbytes + sum(b.nbytes for b in scoring._score(counts, scoring.STRENGTH, iter([packed])))

    assert moved(1800) < 1.5 * moved(180)
