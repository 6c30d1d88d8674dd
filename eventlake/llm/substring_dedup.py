"""Removal of long byte strings that occur more than once, by a hash-compared suffix sort.

Suffixes are compared through prefix hashes: a binary search over lengths finds
how far two suffixes agree, the next byte orders them, and a merge sort needs a
logarithmic number of such comparisons.  Neighbours in the sorted order that
agree over the full length are repeats, which is confirmed on the bytes.

A corpus has too many suffixes to sort them all, and few that repeat.  Of the
100-byte strings inside every window of the wanted length, the one with the least
hash is its anchor; equal windows have equal anchors at equal distances.
Consecutive windows with one anchor form a block.  Blocks whose anchor is unique
cannot repeat, blocks that are equal as a whole need no sorting, and copies met by
one task are settled there.  Only suffixes of the remaining blocks are sorted, each
among those at the same distance from the same anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.text import PrefixHash, TextBlock, mix, staged, text_blocks
from eventlake.sources.storage import read_table

ANCHOR = 100
SHARD_BYTES = 16 << 20
BATCH_ROWS = 2_000
SORTED_BLOCKS = 4_000  # blocks whose suffixes are sorted together, or one anchor's if it has more

PLACES = "shard int, anchors binary, blocks binary, docs binary, places binary, offsets binary, windows binary"
FOUND = "sure boolean, anchor bigint, doc_id bigint, start bigint, windows int, offset int"
RANGE = "doc_id bigint, start bigint, end bigint"


class SuffixOrder:
    """Sorts suffixes of a byte array by their first length bytes."""

    def __init__(self, data: np.ndarray, length: int) -> None:
        self.data, self.length, self.hashes = data, length, PrefixHash(data)

    def extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes suffixes agree over, up to length."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), self.length)
        while (low < high).any():
            middle = (low + high + 1) >> 1
            same = self.hashes.spans(a, a + middle) == self.hashes.spans(b, b + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def _before(self, a: np.ndarray, b: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Whether suffix a sorts before suffix b; equal ones as ties says."""
        agree = self.extension(a, b)
        full = agree == self.length
        last = np.where(full, 0, agree)
        return np.where(full, ties, self.data[a + last] < self.data[b + last])

    def sort(self, starts: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Order of the suffixes within their groups; equal groups must stand together.

        A merge sort of all groups at once: in each pass, every suffix finds
        its place in the neighbouring run by binary search.
        """
        order = np.arange(len(starts))
        new = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        sizes = np.diff(np.append(new, len(group)))
        first, size = np.repeat(new, sizes), np.repeat(sizes, sizes)
        width = 1
        while (active := np.flatnonzero(size > width)).size:
            inside = active - first[active]
            run, own = inside // width, inside % width
            sibling = first[active] + (run ^ 1) * width
            end = first[active] + size[active]
            low, stop = np.minimum(sibling, end), np.minimum(sibling + width, end)
            high, right = stop.copy(), (run & 1) == 1
            suffix = starts[order[active]]
            while (todo := np.flatnonzero(low < high)).size:
                middle = (low[todo] + high[todo]) >> 1
                less = self._before(starts[order[middle]], suffix[todo], right[todo])
                low[todo], high[todo] = np.where(less, middle + 1, low[todo]), np.where(less, high[todo], middle)
            place = first[active] + (run & ~1) * width + own + low - np.minimum(sibling, end)
            order[place] = order[active]
            width *= 2
        return order

    def repeated(self, starts: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Whether each suffix agrees with another of its group over the full length."""
        out = np.zeros(len(starts), dtype=bool)
        if len(starts) < 2:
            return out
        order = self.sort(starts, group)
        a, b = order[:-1], order[1:]
        near = np.flatnonzero(group[a] == group[b])
        near = near[self.extension(starts[a[near]], starts[b[near]]) == self.length]
        windows = np.lib.stride_tricks.sliding_window_view(self.data, self.length)
        for lo in range(0, len(near), 10_000):  # equal hashes are confirmed on the bytes
            at = near[lo : lo + 10_000]
            at = at[(windows[starts[a[at]]] == windows[starts[b[at]]]).all(axis=1)]
            out[a[at]] = out[b[at]] = True
        return out


def _blocks(block: TextBlock, length: int) -> dict[str, np.ndarray]:
    """Runs of windows with one anchor: hashes of anchor and bytes, text, start, windows and anchor offset."""
    names = ("anchor", "bytes", "doc", "start", "windows", "offset")
    n = len(block.data)
    if n < length:
        return {name: np.zeros(0, np.int64) for name in names}
    hashes = PrefixHash(block.data)
    at = np.arange(n - ANCHOR + 1)
    grams = hashes.spans(at, at + ANCHOR)
    low = np.uint64((1 << 31) - 1)
    ranked = (grams & ~low) | at.astype(np.uint64)  # least hash first, then leftmost
    width = length - ANCHOR + 1
    padded = np.full(-(-len(ranked) // width) * width, np.uint64(2**64 - 1))
    padded[: len(ranked)] = ranked
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    count = n - length + 1
    chosen = (np.minimum(behind[:count], ahead[width - 1 : width - 1 + count]) & low).astype(np.int64)
    sizes = np.diff(block.offsets)
    inside = np.zeros(n + 1, dtype=np.int8)  # windows that do not cross texts
    full = sizes >= length
    np.add.at(inside, block.offsets[:-1][full], 1)
    np.add.at(inside, block.offsets[1:][full] - length + 1, -1)
    starts = np.flatnonzero(np.cumsum(inside[:count]))
    chosen = chosen[starts]
    if not len(starts):
        return {name: np.zeros(0, np.int64) for name in names}
    first = np.flatnonzero(np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (starts[1:] != starts[:-1] + 1)]))
    windows = np.diff(np.append(first, len(starts)))
    start, anchor = starts[first], chosen[first]
    doc = np.searchsorted(block.offsets, start, side="right") - 1
    return {
        "anchor": grams[anchor], "bytes": mix(hashes.spans(start, start + windows + length - 1) + windows.astype(np.uint64)),
        "doc": doc + block.first, "start": start - block.offsets[doc], "windows": windows, "offset": anchor - start,
    }


def _places(length: int, shards: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of each batch by shard of their anchor.

    Of blocks that are equal within the batch one goes to its shard, marked as
    repeated by an anchor offset above 127; the others need no further look and
    travel in rows without anchors.
    """
    names = [c.split(" ")[0] for c in PLACES.split(", ")]
    for batch in (whole.slice(lo, BATCH_ROWS) for whole in batches for lo in range(0, whole.num_rows, BATCH_ROWS)):
        parts = [_blocks(b, length) for b in text_blocks(batch.column("text"))]
        if not parts:
            continue
        found = {k: np.concatenate([p[k] for p in parts]) for k in parts[0]}
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)[found["doc"]].astype(np.int64)
        order = np.argsort(found["bytes"], kind="stable")
        same = found["bytes"][order[1:]] == found["bytes"][order[:-1]]
        again, twice = np.zeros(len(order), dtype=bool), np.zeros(len(order), dtype=bool)
        again[order[1:]], twice[order[1:]] = same, same
        twice[order[:-1]] |= same
        columns = (found["anchor"], found["bytes"], ids, found["start"].astype(np.uint32),
                   (found["offset"] + 128 * twice).astype(np.uint8), found["windows"].astype(np.uint8))
        # anchors are least hashes, so they crowd near zero until their bits are spread anew
        shard = (((mix(found["anchor"]) >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)).astype(np.int64)
        for settled in (False, True):
            own = np.flatnonzero(again == settled)
            own = own[np.argsort(shard[own], kind="stable")]
            cut = np.searchsorted(shard[own], np.arange(shards + 1))
            rows = [(s, own[lo:hi]) for s, (lo, hi) in enumerate(zip(cut[:-1], cut[1:], strict=True)) if hi > lo]
            empty = (0, 1) if settled else ()
            yield pa.RecordBatch.from_arrays(
                [pa.array([s for s, _ in rows], pa.int32()), *(
                    pa.array([b"" if i in empty else c[x].tobytes() for _, x in rows], pa.binary()) for i, c in enumerate(columns))],
                names=names)


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks that are repeats for sure, and one of each kind of block where an anchor has several kinds."""
    kinds = (np.uint64, np.uint64, np.int64, np.uint32, np.uint8, np.uint8)

    def rows(sure: bool, anchor: np.ndarray, ids: np.ndarray, start: np.ndarray, windows: np.ndarray, offset: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(ids), sure)), pa.array(anchor.view(np.int64)), pa.array(ids), pa.array(start.astype(np.int64)),
             pa.array(windows.astype(np.int32)), pa.array((offset & 127).astype(np.int32))],
            names=[c.split(" ")[0] for c in FOUND.split(", ")])

    def judge(held: list[list[bytes]]) -> Iterator[pa.RecordBatch]:
        anchor, content, ids, start, offset, windows = (
            np.frombuffer(b"".join(r[i] for r in held), kind) for i, kind in enumerate(kinds))
        order = np.lexsort((content, anchor))
        anchor, content, ids, start, offset, windows = (x[order] for x in (anchor, content, ids, start, offset, windows))
        new_anchor = np.concatenate([[True], anchor[1:] != anchor[:-1]])
        new = new_anchor | np.concatenate([[True], content[1:] != content[:-1]])
        kind = np.cumsum(new) - 1
        sure = (np.bincount(kind)[kind] > 1) | (offset > 127)
        yield rows(True, anchor[sure], ids[sure], start[sure], windows[sure], offset[sure])
        group = np.cumsum(new_anchor) - 1
        several = np.bincount(group, new)[group] > 1
        some = new & several
        yield rows(False, anchor[some], ids[some], start[some], windows[some], offset[some])

    held: list[list[bytes]] = []
    shard = None
    for batch in batches:
        for r in batch.to_pylist():
            packed = [r[c] for c in ("anchors", "blocks", "docs", "places", "offsets", "windows")]
            if not packed[0]:
                ids = np.frombuffer(packed[2], np.int64)
                yield rows(True, np.zeros(len(ids), np.uint64), ids, *(np.frombuffer(packed[i], kinds[i]) for i in (3, 5, 4)))
                continue
            if held and r["shard"] != shard:
                yield from judge(held)
                held = []
            shard = r["shard"]
            held.append(packed)
    if held:
        yield from judge(held)


def _sorted_ranges(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte ranges covered by repeated windows, from blocks (with their bytes) sorted by anchor."""

    def judge(table: pa.Table) -> pa.RecordBatch:
        anchor, ids, start, windows, offset = (table.column(c).to_numpy() for c in ("anchor", "doc_id", "start", "windows", "offset"))
        pieces = table.column("bytes").to_pylist()
        data = np.frombuffer(b"".join(pieces), np.uint8)
        base = np.concatenate([[0], np.cumsum([len(p) for p in pieces])[:-1]])
        which = np.repeat(np.arange(len(ids)), windows)
        step = np.arange(len(which)) - np.repeat(np.cumsum(windows) - windows, windows)
        number = np.cumsum(np.concatenate([[0], anchor[1:] != anchor[:-1]]))
        group = number[which] * 256 + offset[which] - step + 128  # same anchor, same distance
        order = np.argsort(group, kind="stable")
        repeated = np.zeros(len(which), dtype=bool)
        repeated[order] = SuffixOrder(data, length).repeated((base[which] + step)[order], group[order])
        at = np.flatnonzero(repeated)
        new = np.ones(len(at), dtype=bool)
        new[1:] = (at[1:] != at[:-1] + 1) | (which[at[1:]] != which[at[:-1]])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(at)) - 1 if len(at) else first
        begin, end = at[first], at[last]
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[which[begin]]), pa.array(start[which[begin]] + step[begin]), pa.array(start[which[end]] + step[end] + length)],
            names=["doc_id", "start", "end"])

    held: list[pa.RecordBatch] = []
    for whole in batches:
        for lo in range(0, whole.num_rows, SORTED_BLOCKS):
            held.append(whole.slice(lo, SORTED_BLOCKS))
            if sum(b.num_rows for b in held) >= SORTED_BLOCKS:
                table = pa.Table.from_batches(held)
                anchor = table.column("anchor").to_numpy()
                cut = int(np.argmax(anchor == anchor[-1]))  # the last anchor may have more blocks to come
                if cut:
                    yield judge(table.slice(0, cut))
                held = table.slice(cut).combine_chunks().to_batches()
    if held:
        yield judge(pa.Table.from_batches(held))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the ranges out of each text."""
    for batch in (whole.slice(lo, 256) for whole in batches for lo in range(0, whole.num_rows, 256)):
        out: list[tuple[bytes, int, int]] = []
        for text, ranges in zip(batch.column("text"), batch.column("ranges").to_pylist(), strict=True):
            data = (text.as_py() or "").encode("utf-8")
            kept, removed, spans, end = [], 0, 0, 0
            open_from = -1
            for r in sorted(ranges or [], key=lambda r: r["start"]):
                if r["start"] > end or open_from < 0:
                    kept.append(data[end if open_from >= 0 else 0 : r["start"]])
                    spans, open_from, end = spans + 1, r["start"], r["start"]
                removed += max(0, r["end"] - end)
                end = max(end, r["end"])
            kept.append(data[end:])
            out.append((b"".join(kept), removed, spans))
        remaining, removed, spans = zip(*out, strict=True) if out else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(k) + n for k, n in zip(remaining, removed, strict=True)], pa.int64()),
             pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(remaining, pa.binary())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "remaining"])


def remove_repeats(spark: SparkSession, docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte covered by a string of length bytes that starts anywhere else too.

    docs has an integer doc_id, and text.  Strings never cross texts, may
    overlap, and are judged on the input.  length is from 101 to 227.  Returns
    doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and remaining,
    the bytes left (a cut can fall inside a character).  Null and empty texts
    have no bytes.  Rows that repeat a doc_id count as texts of their own and
    lose what any of them repeats; rows without a doc_id are left out.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(4, -(-size // SHARD_BYTES))

    places = rows.mapInArrow(lambda batches: _places(length, shards, batches), PLACES)
    found = staged(spark, places.repartition(shards, "shard").sortWithinPartitions("shard").mapInArrow(_candidates, FOUND), "repeats")

    unsure = found.where("NOT sure").join(rows, "doc_id").select(
        "anchor", "doc_id", "start", "windows", "offset",
        F.substring(F.col("text").cast("binary"), F.col("start").cast("int") + 1, F.col("windows") + length - 1).alias("bytes"))
    sorted_ = unsure.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        lambda batches: _sorted_ranges(length, batches), RANGE)
    sure = found.where("sure").select("doc_id", "start", (F.col("start") + F.col("windows") + length - 1).alias("end"))
    ranges = sorted_.union(sure).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    return rows.join(ranges, "doc_id", "left").mapInArrow(
        _cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, remaining binary")


def dedup_document_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Removed byte counts and the digest of the remaining bytes of every document of a table folder."""
    return remove_repeats(spark, read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("remaining", 256).alias("kept_sha256"))
