"""Byte-pair encoding and decoding with a segment tree over pair ranks.

Every word starts as one token per byte.  A segment tree holds the merge rank
of each adjacent pair of tokens; its root names the leftmost pair of lowest
rank, that pair is merged, and the two or three leaves it touches are updated
in logarithmic time, until no pair can be merged.  Each worker remembers a
bounded number of the words it has encoded, because texts repeat them.

The vocabulary is a JSON file of the ``tokenizers`` library for byte-level BPE
with word ends: text is normalised (NFC, lower case), split into letters,
single digits and other signs, and white space is dropped.  Texts with
characters that are newer than Python's Unicode tables are normalised and split
by the library, whose tables decide what a letter is.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlake.sources.storage import read_table

NO_PAIR = 1 << 62
SLICE_ROWS = 512
REMEMBERED_WORDS = 250_000
LONGEST_REMEMBERED = 64

# White space of the splitting rule; str.split() also splits at \x1c-\x1f.
_SPACES = r"\t-\r \x85\xa0  -     　"
_PIECE = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{_SPACES}\p{{L}}\p{{N}}]+")
_ODD_SPACE = re.compile("[\x1c-\x1f]")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def merge_word(ids: list[int], ranks: dict[tuple[int, int], int], merged: list[int]) -> list[int]:
    """Apply merges, lowest rank first and leftmost first among equals.

    A leaf holds rank * pairs + position, so the least value at the root is
    the leftmost pair of lowest rank whatever the shape of the tree.
    """
    pairs = len(ids) - 1
    if pairs < 1:
        return ids
    rank_of = ranks.get
    tree = [NO_PAIR] * pairs
    tree += [rank_of(p, NO_PAIR) * pairs + i for i, p in enumerate(zip(ids, ids[1:], strict=False))]
    for node in range(pairs - 1, 0, -1):
        a, b = tree[2 * node], tree[2 * node + 1]
        tree[node] = a if a < b else b

    after, before = list(range(1, pairs + 2)), list(range(-1, pairs))
    while (best := tree[1]) < NO_PAIR:
        rank, left = divmod(best, pairs)
        gone = after[left]
        token = ids[left] = merged[rank]
        ids[gone] = -1
        right = after[left] = after[gone]
        if right <= pairs:
            before[right] = left
            changed = [(gone, NO_PAIR), (left, rank_of((token, ids[right]), NO_PAIR) * pairs + left)]
        else:
            changed = [(left, NO_PAIR)]
        if (previous := before[left]) >= 0:
            changed.append((previous, rank_of((ids[previous], token), NO_PAIR) * pairs + previous))
        for leaf, value in changed:
            node = pairs + leaf
            while tree[node] != value:
                tree[node] = value
                if node == 1:
                    break
                other = tree[node ^ 1]
                if other < value:
                    value = other
                node >>= 1
    return [i for i in ids if i >= 0]


class _Words(dict):
    """Remembered words: text without white space -> its ids as int32 bytes.

    When full, the words become the older generation; those met again return.
    Only single words are kept: words with signs around them are rarely met
    again, and long runs of letters would take memory without a bound.
    """

    def __init__(self, codec: WordBpe) -> None:
        self.codec = codec
        self.older: dict[str, bytes] = {}

    def __missing__(self, chunk: str) -> bytes:
        if (found := self.older.pop(chunk, None)) is None:
            pieces = _PIECE.findall(chunk)
            if len(pieces) != 1 or pieces[0] != chunk:
                return b"".join([self[p] for p in pieces])
            found = self.codec.encode_piece(chunk)
            if len(chunk) > LONGEST_REMEMBERED:
                return found
        if len(self) >= REMEMBERED_WORDS:
            self.older = dict(self)
            self.clear()
        self[chunk] = found
        return found


class WordBpe:
    """One vocabulary: encodes texts to token ids and decodes ids to text."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            stored = json.load(f)
        vocab, end = stored["model"]["vocab"], stored["model"]["end_of_word_suffix"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in stored["model"]["merges"]]
        self.ranks = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [vocab[a + b] for a, b in pairs]
        letters = byte_letters()
        self.inner = [vocab.get(c) for c in letters]
        self.last = [vocab.get(c + end) for c in letters]
        self.added = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None
        names = {i: t for t, i in (vocab | self.added).items()}
        self.names = pa.array([names.get(i) for i in range(max(names) + 1)], pa.large_string())
        self.words = _Words(self)
        self.path = path

    @cached_property
    def library(self) -> Tokenizer:
        """The tokenizers library's own reading of the vocabulary, loaded when a text first needs it."""
        return Tokenizer.from_file(self.path)

    def encode_piece(self, piece: str) -> bytes:
        data = piece.encode("utf-8")
        ids = [self.inner[b] for b in data[:-1]] + [self.last[data[-1]]]
        return np.array(merge_word([i for i in ids if i is not None], self.ranks, self.merged), np.int32).tobytes()

    def _plain(self, text: str) -> bytes:
        if not text.isascii():
            if any(unicodedata.category(c) == "Cn" for c in set(text)):
                text = self.library.normalizer.normalize_str(text)
                pieces = [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]
                return b"".join(map(self.encode_piece, pieces))
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        chunks = re.split(f"[{_SPACES}]+", text) if _ODD_SPACE.search(text) else text.split()
        return b"".join(map(self.words.__getitem__, chunks))

    def encode(self, text: str | None) -> bytes:
        """Token ids of one text as int32 bytes; the names of special tokens in it become their ids."""
        text = text or ""
        if not any(t in text for t in self.added):
            return self._plain(text)
        return b"".join(
            np.int32(self.added[part]).tobytes() if part in self.added else self._plain(part)
            for part in self.added_pattern.split(text)
        )

    def encode_all(self, texts: pa.Array) -> pa.Array:
        found = [self.encode(t) for t in texts.to_pylist()]
        offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in found])]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), np.int32)))

    def decode_all(self, ids: pa.Array) -> pa.Array:
        """Token names joined by one space, special tokens included; null for null ids."""
        ids = ids.cast(pa.large_list(pa.int32()))
        names = pa.LargeListArray.from_arrays(ids.offsets, self.names.take(ids.values), mask=ids.is_null())
        return pc.binary_join(names, pa.scalar(" ", pa.large_string())).cast(pa.string())


@lru_cache(maxsize=2)
def _codec(path: str) -> WordBpe:
    return WordBpe(path)


# Column read, column made, its type, and the codec's method.
_ENCODE = ("text", "ids", "array<int>", "encode_all")
_DECODE = ("ids", "decoded", "string", "decode_all")


def _with_columns(df: DataFrame, steps: list[tuple[str, str, str, str]], path: str) -> DataFrame:
    """Add columns that codec methods compute, one after the other, a few hundred rows at a time."""
    made = [name for _, name, _, _ in steps]
    kept = [c for c in df.columns if c not in made]
    rows = df.select(*kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(path)
        for batch in batches:
            for lo in range(0, batch.num_rows, SLICE_ROWS):
                columns = dict(zip(kept, batch.slice(lo, SLICE_ROWS).columns, strict=True))
                for given, name, _, convert in steps:
                    # A fresh copy: slices of nested columns keep offsets into the whole batch.
                    columns[name] = getattr(codec, convert)(pa.concat_arrays([columns[given]]))
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema]
    return rows.mapInArrow(run, ", ".join(fields + [f"{name} {kind}" for _, name, kind, _ in steps]))


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Add ids, the token ids of the column text.

    vocabulary is the path of the JSON file on every worker.  A null or empty
    text has no tokens.  Every row is encoded by itself, whole, so repeated
    rows and extra columns pass through; a column named ids is replaced.
    """
    return _with_columns(docs, [_ENCODE], vocabulary)


def decode(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """Add decoded, the text that the column ids stands for (null ids: null)."""
    return _with_columns(tokens, [_DECODE], vocabulary)


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Add ids and decoded, as encode and then decode do.

    Both steps share one Python worker, and so one vocabulary, in each task.
    """
    return _with_columns(docs, [_ENCODE, _DECODE], vocabulary)


def encode_documents(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode every document of a table folder; digests of both results.

    The vocabulary defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or default_vocabulary()
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_and_decode(docs, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
