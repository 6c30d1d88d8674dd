"""Periodic runs of words: stretches in which the same few words come again and again.

Broken generators and page templates leave texts that repeat a phrase over and
over.  A run is such a stretch, as long as its period lets it be.  It is found
with longest common extensions (how far two places of a text agree), which a
difference cover makes cheap:

* Positions are sampled so that any two of them reach sampled ones after the
  same few steps.  Only suffixes at sampled positions are sorted.
* Two places are compared word by word for those few steps; from there a sparse
  table over the common prefixes of neighbouring suffixes gives the rest.
* For every period p, the places 0, p, 2p, ... are looked at.  A long enough run
  holds several of them in a row, and extending one to both sides gives the run.

Many texts are handled at once, as one sequence of word numbers in which every
text ends with a word of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.text import Spans, TextBlock, text_blocks, words

COVER_STEP = 13
COVER = np.array([0, 1, 3, 9])  # every difference modulo 13 lies between two of these
LEAST_WORDS = 6
LEAST_PERIODS = 4
BLOCK_BYTES = 1 << 20
PAIRS_AT_ONCE = 1 << 19


def _shifts() -> np.ndarray:
    """Steps after which two positions, given modulo COVER_STEP, are both sampled."""
    inside = np.isin(np.arange(2 * COVER_STEP) % COVER_STEP, COVER)
    table = np.zeros((COVER_STEP, COVER_STEP), dtype=np.int64)
    for a in range(COVER_STEP):
        for b in range(COVER_STEP):
            table[a, b] = next(d for d in range(COVER_STEP) if inside[a + d] and inside[b + d])
    return table


SHIFTS = _shifts()


def _ranks(*keys: np.ndarray) -> np.ndarray:
    """Dense ranks of rows compared by several keys, the first one first."""
    order = np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0], kind="stable")
    new = np.zeros(len(order), dtype=bool)
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    ranks = np.empty(len(order), dtype=np.int64)
    ranks[order] = np.cumsum(new)
    return ranks


class Extensions:
    """Longest common extensions to the right between any two positions of a sequence."""

    def __init__(self, sequence: np.ndarray) -> None:
        """sequence holds numbers from 0 to 2^31; its last one must occur nowhere else."""
        self.n = n = len(sequence)
        self.padded = np.concatenate([sequence, np.full(2 * COVER_STEP, -1)])
        sampled = np.flatnonzero(np.isin(np.arange(n) % COVER_STEP, COVER))
        self.place = np.zeros(n, dtype=np.int64)
        self.place[sampled] = np.arange(len(sampled))
        # Rank the sampled suffixes by their first COVER_STEP words, then by twice as many, and so on.
        pairs = [(self.padded[sampled + i] << 32) + self.padded[sampled + i + 1] for i in range(0, COVER_STEP - 1, 2)]
        levels = [_ranks(*pairs, self.padded[sampled + COVER_STEP - 1])]
        while levels[-1].max(initial=0) < len(sampled) - 1:
            at = sampled + (COVER_STEP << len(levels) - 1)
            later = np.where(at < n, levels[-1][self.place[np.minimum(at, n - 1)]], -1)
            levels.append(_ranks((levels[-1] << 32) + later))
        self.rank = levels[-1]

        # What each suffix has in common with the next in order: whole widths by rank, the rest word by word.
        order = np.argsort(self.rank)
        left, right = sampled[order[:-1]], sampled[order[1:]]
        common = np.zeros(len(left), dtype=np.int64)
        for k in reversed(range(len(levels))):
            same = levels[k][self.place[left + common]] == levels[k][self.place[right + common]]
            common += np.where(same, COVER_STEP << k, 0)
        common += self._direct(left + common, right + common, np.full(len(left), COVER_STEP))
        self.table = [common]
        while len(common) >= 2 << len(self.table) - 1:
            last, step = self.table[-1], 1 << len(self.table) - 1
            self.table.append(np.minimum(last[:-step], last[step:]))

    def _direct(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Words that agree from a and b on, up to limit, which is at most COVER_STEP."""
        common, open_ = np.zeros(len(a), dtype=np.int64), np.arange(len(a))
        for step in range(COVER_STEP):
            open_ = open_[limit[open_] > step]
            open_ = open_[self.padded[a[open_] + step] == self.padded[b[open_] + step]]
            if not len(open_):
                break
            common[open_] += 1
        return common

    def between(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from a on equal those from b on, for each pair of different positions."""
        shift = SHIFTS[a % COVER_STEP, b % COVER_STEP]
        common = self._direct(a, b, shift)
        on = np.flatnonzero(common == shift)
        low, high = self.rank[self.place[a[on] + shift[on]]], self.rank[self.place[b[on] + shift[on]]]
        low, high = np.minimum(low, high), np.maximum(low, high)
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            common[on[at]] += np.minimum(self.table[k][low[at]], self.table[k][high[at] - (1 << k)])
        return common


def repeated_places(sequence: np.ndarray, longest: int, periods: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods at which a run of at least that many periods may lie.

    For a period p, a run of k periods holds k of the places 0, p, 2p, ..., each
    with the same word as the next.  One in k - 1 such places is enough to find it.
    """
    places, found = [], []
    for period in range(1, longest // periods + 1):
        grid = sequence[::period]
        equal = grid[1:] == grid[:-1]
        in_row = equal[: len(equal) - periods + 2].copy()
        for i in range(1, periods - 1):
            in_row &= equal[i : len(equal) - periods + 2 + i]
        first = np.flatnonzero(in_row)
        if len(first):
            # The first place from each start on whose number divides by periods - 1 lies in the same run.
            at = np.unique(-(-first // (periods - 1)) * (periods - 1)) * period
            places.append(at)
            found.append(np.full(len(at), period))
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(places), np.concatenate(found)


def find_in_sequence(sequence: np.ndarray, text: np.ndarray, longest: int, least: int, periods: int) -> np.ndarray:
    """Runs of a sequence of words as rows (start, end, period), by start and then period.

    text tells which text each word is in; every text ends with a word of its own.
    """
    place, period = repeated_places(sequence, longest, periods)
    inside = place + period < len(sequence)
    place, period = place[inside], period[inside]
    inside = text[place] == text[place + period]
    place, period = place[inside], period[inside]
    if not len(place):
        return np.zeros((0, 3), dtype=np.int64)
    # Only texts with such places are looked at further; a word of its own also comes first, for the way back.
    wanted = np.zeros(text[-1] + 1, dtype=bool)
    wanted[text[place]] = True
    kept = np.flatnonzero(wanted[text])
    part = np.concatenate([[sequence.max() + 1], sequence[kept]])
    on, back = Extensions(part), Extensions(part[::-1])
    runs = []
    for lo in range(0, len(place), PAIRS_AT_ONCE):
        p = period[lo : lo + PAIRS_AT_ONCE]
        a = np.searchsorted(kept, place[lo : lo + PAIRS_AT_ONCE]) + 1
        after, before = on.between(a, a + p), back.between(len(part) - a, len(part) - a - p)
        long_enough = before + after + p >= np.maximum(least, periods * p)
        start = kept[a - 1] - before
        runs.append(np.unique(np.stack([start, start + before + after + p, p], axis=1)[long_enough], axis=0))
    found = np.unique(np.concatenate(runs), axis=0)
    # A stretch with period p also has periods 2p, 3p, ...: the first of equal stretches has the smallest.
    first = np.ones(len(found), dtype=bool)
    first[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    found = found[first]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _word_numbers(block: TextBlock, found: Spans) -> np.ndarray:
    """A number for each word of a block; equal words have equal numbers."""
    lengths = found.ends - found.starts
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    inside = np.zeros(len(block.data) + 1, dtype=np.int8)
    inside[found.starts] += 1
    inside[found.ends] -= 1
    letters = block.data[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)]
    array = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    return array.dictionary_encode().indices.to_numpy().astype(np.int64)


def _collapsed(block: TextBlock, found: Spans, kept: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by single spaces."""
    starts, ends, text = found.starts[kept], found.ends[kept], found.doc[kept]
    goes_on = np.zeros(len(text), dtype=bool)
    goes_on[:-1] = text[1:] == text[:-1]
    data = np.append(block.data, np.uint8(0))
    data[ends[goes_on]] = ord(" ")  # a word that isn't its text's last is followed by white space
    edges = np.zeros(len(data) + 1, dtype=np.int8)
    np.add.at(edges, starts, 1)
    np.add.at(edges, ends + goes_on, -1)
    letters = data[np.cumsum(edges[:-1], dtype=np.int8).astype(bool)]
    sizes = np.bincount(text, ends - starts + goes_on, minlength=len(block)).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return pa.LargeStringArray.from_buffers(len(block), pa.py_buffer(offsets), pa.py_buffer(letters))


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _block_runs(block: TextBlock, least: int, periods: int) -> tuple[pa.Array, pa.Array]:
    """The runs of every text of a block, and what is left of it."""
    found = words(block)
    counts = found.counts()
    numbers = _word_numbers(block, found)
    ends = numbers.max(initial=-1) + 1 + np.arange(len(block))
    sequence = np.insert(numbers, found.first[1:], ends)
    text = np.repeat(np.arange(len(block)), counts + 1)
    runs = find_in_sequence(sequence, text, int(counts.max(initial=0)), least, periods)
    own = text[runs[:, 0]]
    # Places in the sequence are one ahead of word numbers for every text that has ended before.
    edges = np.zeros(len(numbers) + 1, dtype=np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2] - own, 1)
    np.add.at(edges, runs[:, 1] - own, -1)
    kept = np.cumsum(edges[:-1]) == 0
    fields = (runs[:, 0] - own - found.first[own], runs[:, 1] - runs[:, 0], runs[:, 2])
    listed = pa.StructArray.from_arrays([pa.array(f, pa.int64()) for f in fields], fields=list(RUN))
    offsets = np.searchsorted(own, np.arange(len(block) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), listed), _collapsed(block, found, kept)


def find_runs(docs: DataFrame, least: int = LEAST_WORDS, periods: int = LEAST_PERIODS) -> DataFrame:
    """Runs of repeated words in every text: doc_id, runs (start, length and period, in words) and collapsed.

    Words stand between white space and count from 0.  A run is a stretch of at
    least ``least`` words and ``periods`` periods that can't be made longer; its
    period is the smallest it has.  collapsed has the text's words joined by
    single spaces, without those that a run repeats: its first period stays.

    A null or empty text has no runs and collapses to an empty one.  Rows keep
    their number, whatever their doc_id; other columns are not read.
    """
    if periods < 3:
        raise ValueError("runs of fewer than three periods are not found this way")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text"), BLOCK_BYTES):
                runs, collapsed = _block_runs(block, least, periods)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first, len(block)), runs, collapsed.cast(pa.string())], names=["doc_id", "runs", "collapsed"]
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")


def summarise_runs(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, its longest, and checksums of all runs and of the collapsed text.

    Of runs equally long the one that starts first counts, then the one of the
    smallest period.  runs_sha256 is taken over ``start,length,period`` lines.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    return find_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
