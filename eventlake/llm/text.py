"""Text helpers shared by the corpus operators.

Two families: column expressions that stay in the JVM, and array helpers for
operators that read Arrow batches.  The array helpers view a batch of texts as
one byte array and find words, lines and their hashes with whole-array
operations, a few megabytes at a time, so memory does not grow with the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.sources.storage import scratch_dir

WHITE = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BLOCK_BYTES = 1 << 18
SMALL_ROWS = 1_000_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[ord(c) for c in WHITE]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is.

    Pure ASCII text takes the fast built-in; only other text is translated
    character by character.
    """
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def staged(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to the cluster's shared folder and read it back.

    Cuts the lineage: what follows reads files that survive a lost executor.
    """
    path = scratch_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small(df: DataFrame, rows: int = SMALL_ROWS) -> DataFrame:
    """A staged table of ids or words, copied to every executor if it has few rows; a larger one is shuffled."""
    return F.broadcast(df) if df.count() <= rows else df


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection, so equality is kept)."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = np.ones(1, dtype=np.uint64)
        self.down = np.ones(1, dtype=np.uint64)

    def grow(self, n: int) -> None:
        if len(self.up) < n:
            n = max(n, BLOCK_BYTES + 1)
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                steps = np.full(n, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))


_POWERS = _Powers()


class PrefixHash:
    """Polynomial prefix hashes modulo 2^64: the hash of any span in constant time."""

    def __init__(self, data: np.ndarray) -> None:
        _POWERS.grow(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _POWERS.up[: len(data)], out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of data[start:end] for each pair; equal bytes give equal hashes."""
        return mix((self.sums[ends] - self.sums[starts]) * _POWERS.down[starts])


@dataclass
class TextBlock:
    """Some consecutive texts of a batch, as one byte array."""

    first: int  # row of the first text within its batch
    data: np.ndarray  # uint8, the texts one after the other
    offsets: np.ndarray  # int64, n + 1 positions in data

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> TextBlock:
        return TextBlock(self.first, _LOWER[self.data], self.offsets)


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a batch's texts into blocks of about block_bytes; a longer text is a block of its own.

    Null texts count as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, where, held = texts.buffers()
    offsets = np.frombuffer(where, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(held, dtype=np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + block_bytes, side="right")) - 1)
        hi = min(hi, len(texts))
        yield TextBlock(lo, data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
        lo = hi


@dataclass
class Spans:
    """Words or lines of a block: where each starts and ends, and which text it is in."""

    starts: np.ndarray
    ends: np.ndarray
    doc: np.ndarray
    first: np.ndarray  # n + 1: spans of text i are first[i]:first[i + 1]

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def words(block: TextBlock, between: np.ndarray = _SPACE) -> Spans:
    """Runs of bytes other than space and \\t\\n\\v\\f\\r, never across two texts.

    between may mark other bytes (256 booleans) as standing between words.
    """
    space = between[block.data]
    n = len(space)
    begins = np.ones(n + 1, dtype=bool)
    begins[1:n] = space[:-1]
    begins[block.offsets] = True
    starts = np.flatnonzero(begins[:n] & ~space)
    stops = np.ones(n, dtype=bool)
    stops[:-1] = space[1:]
    stops[block.offsets[1:][block.offsets[1:] > 0] - 1] = True
    ends = np.flatnonzero(stops & ~space) + 1
    first = np.searchsorted(starts, block.offsets)
    return Spans(starts, ends, np.repeat(np.arange(len(block)), np.diff(first)), first)


def lines(block: TextBlock) -> Spans:
    """Each text split at \\n; an empty text is one empty line."""
    breaks = np.flatnonzero(block.data == 10)
    doc_of = np.searchsorted(block.offsets, breaks, side="right") - 1
    counts = np.bincount(doc_of, minlength=len(block)) + 1
    first = np.concatenate([[0], np.cumsum(counts)])
    doc = np.repeat(np.arange(len(block)), counts)
    starts, ends = np.empty(first[-1], np.int64), np.empty(first[-1], np.int64)
    opening = np.zeros(first[-1], dtype=bool)
    opening[first[:-1]] = True
    closing = np.zeros(first[-1], dtype=bool)
    closing[first[1:] - 1] = True
    starts[opening], starts[~opening] = block.offsets[:-1], breaks + 1
    ends[closing], ends[~closing] = block.offsets[1:], breaks
    return Spans(starts, ends, doc, first)
