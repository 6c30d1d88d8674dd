"""Token files: the library's ids come back, one document at a time, and damage is noticed."""

from __future__ import annotations

import glob
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from eventlake.llm import token_files

TEXTS = ["Some words, some more.", None, "", "é 日本 \x00 \n\n", "word " * 5000, "Some words, some more."]


@pytest.fixture(scope="module")
def ids():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY))
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in TEXTS]


def _written(spark, folder, file_bytes=4096):
    docs = spark.createDataFrame([(10 - i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id int, text string, content string")
    token_files.write_token_files(docs, f"{folder}/ids", file_bytes=file_bytes)
    return f"{folder}/ids"


def test_every_document_comes_back_in_order_of_id(spark, folder, ids):
    path = _written(spark, folder)
    assert {r.doc_id: r.ids for r in token_files.read_tokens(spark, path).collect()} == {10 - i: x for i, x in enumerate(ids)}
    start = 0
    for row, own in zip(token_files.check_token_files(spark, path).orderBy("doc_id").collect(), reversed(ids), strict=True):
        assert (row.start, row.n_tokens) == (start, len(own))
        start += len(own)


def test_files_are_plain_zstandard_and_only_wanted_frames_are_unpacked(spark, folder, ids):
    (name,) = glob.glob(f"{_written(spark, folder, 1 << 20)}/part-*")
    with open(name, "rb") as f:
        content = f.read()
    with zstandard.ZstdDecompressor().stream_reader(content, read_across_frames=True) as stream:
        assert np.frombuffer(stream.read(), "<u4").tolist() == [i for own in reversed(ids) for i in own]
    found = token_files.TokenFile.open(content)
    damaged = bytearray(content)
    damaged[found.starts[1] + found.entries[1, 0] - 1] ^= 1
    damaged = token_files.TokenFile.open(bytes(damaged))
    assert damaged.ids(0) == found.ids(0)
    with pytest.raises((ValueError, zstandard.ZstdError)):
        damaged.ids(1)
    wanted = token_files.read_tokens(spark, os.path.dirname(name), [7, 99]).collect()
    assert [(r.doc_id, r.ids) for r in wanted] == [(7, ids[3])]


def test_missing_and_repeated_ids_keep_their_rows_and_no_rows_make_no_files(spark, folder):
    docs = spark.createDataFrame([(None, "b"), (1, "y"), (None, "a"), (1, "x")], "doc_id long, text string")
    token_files.write_token_files(docs, f"{folder}/odd")
    rows = token_files.check_token_files(spark, f"{folder}/odd").orderBy("start").collect()
    assert [(r.doc_id, r.start) for r in rows] == [(None, 0), (None, 2), (1, 4), (1, 6)]
    token_files.write_token_files(docs.limit(0), f"{folder}/none")
    assert token_files.check_token_files(spark, f"{folder}/none").count() == 0


def test_other_files_are_refused():
    with pytest.raises(ValueError, match="seek table"):
        token_files.TokenFile.open(b"some other file's bytes")


def test_texts_encoded_piece_by_piece_have_the_tokens_of_whole_texts():
    """Made-up texts with every kind of space and sign next to each other."""
    pick = random.Random(6)
    signs = [" ", " ", " ", "a", "Word", "'s", "é", "日", "7", ".", "<|endoftext|>", " ", "　", " ", "\x85", "\x1c", "\n", "\t", " ", "🙂", "ß", "̀", "я"]
    texts = ["".join(pick.choices(signs, k=pick.randint(0, 30))) for _ in range(20_000)] + ["", " ", "a b", " a", "a "]
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)
    tokenizer = Tokenizer.from_file(vocabulary)
    whole = [[*e.ids, 0] for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    encoder = token_files.Encoder(vocabulary)
    for _ in range(2):  # the second time from memory
        assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(pa.array(texts))] == whole
