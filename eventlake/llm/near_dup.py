"""Near-duplicate documents: MinHash signatures joined within a Hamming distance.

A document is the set of its distinct 5-word shingles.  Its signature is a row
of 16-bit symbols, the low bits of as many minimum hashes; two signatures differ
in about as large a share of symbols as the sets do.  Pairs that differ in less
than half of the symbols are candidates.  The signature is as long as it takes
for a pair at the linking similarity to be beyond that only a few times in a
million: 32 symbols for 0.85, more for less.

To find them all, signatures are cut into chunks of four symbols: with less
than half of them different, some chunk holds one difference at most.  Every chunk is filed once for each symbol that may
differ, with that symbol left out, so any pair within the distance meets under
some key.  Under each key, documents are first compared with one of them only.
What remains are keys whose documents are not yet in one component; there
signatures of different components are compared, big keys in blocks, and a
longer signature leaves few pairs that are not links.  Links are confirmed on the full sets, and documents with equal sets
are one document throughout, so no group is ever expanded into all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.components import components
from eventlake.llm.text import PrefixHash, TextBlock, mix, small, staged, text_blocks, words
from eventlake.sources.storage import read_table

SHINGLE = 5
CHUNK = 4  # symbols
MISSED = 4e-6  # share of pairs at the linking similarity that may be beyond the distance
FINE_SYMBOLS = 512  # of 8 bits
BLOCK_ROWS = 2000  # documents of one key compared with each other in one go

_KEPT = list(combinations(range(CHUNK), CHUNK - 1))
_SEEDS = mix(np.arange(1, FINE_SYMBOLS + 1, dtype=np.uint64))
_FACTORS = mix(np.arange(1001, FINE_SYMBOLS + 1001, dtype=np.uint64)) | np.uint64(1)


def signature_length(least_percent: int) -> int:
    """Symbols of which a pair at the linking similarity differs in half or more only MISSED of the time."""
    apart = 1 - least_percent / 100
    for n in range(32, FINE_SYMBOLS + 1, CHUNK):
        if sum(math.comb(n, k) * apart**k * (1 - apart) ** (n - k) for k in range(n // 2, n + 1)) <= MISSED:
            return n
    raise ValueError(f"near-duplicates can't be found reliably from {least_percent} percent of shared shingles on")


def fine_distance(least_percent: int) -> int:
    """Differing symbols of the longer signature: those expected at the linking similarity and five standard deviations."""
    apart = 1 - least_percent / 100
    return math.ceil(FINE_SYMBOLS * apart + 5 * math.sqrt(FINE_SYMBOLS * apart * (1 - apart)))


def shingle_sets(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts of a block, and where each text's begin (n + 1)."""
    block = block.lowered()
    found = words(block)
    word = PrefixHash(block.data).spans(found.starts, found.ends)
    at = np.flatnonzero(found.doc[SHINGLE - 1 :] == found.doc[: 1 - SHINGLE]) if len(word) >= SHINGLE else np.zeros(0, int)
    hashes, doc = word[at], found.doc[at]
    for k in range(1, SHINGLE):
        hashes = mix(hashes + word[at + k])
    counts = found.counts()
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    if len(short):
        whole = [word[found.first[i]] for i in short]
        for n, i in enumerate(short):
            for w in word[found.first[i] + 1 : found.first[i + 1]]:
                whole[n] = mix(np.array([whole[n]]) + w)[0]
        where = np.searchsorted(doc, short)
        hashes, doc = np.insert(hashes, where, whole), np.insert(doc, where, short)
    first = np.searchsorted(doc, np.arange(len(block) + 1))
    for lo, hi in zip(first[:-1], first[1:], strict=True):
        hashes[lo:hi].sort()
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    return hashes[new], np.searchsorted(doc[new], np.arange(len(block) + 1))


def _minima(hashes: np.ndarray, begin: np.ndarray, symbols: np.ndarray, rows: np.ndarray) -> None:
    """Fill the given rows of symbols with the low bits of the minimum hashes of each set."""
    for k in range(symbols.shape[1]):
        least = np.minimum.reduceat((hashes ^ _SEEDS[k]) * _FACTORS[k], begin)
        symbols[rows, k] = (mix(least) & np.uint64(np.iinfo(symbols.dtype).max)).astype(symbols.dtype)


def _packed(symbols: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in symbols], pa.binary())


def _signed(ids: pa.Array, texts: pa.Array, length: int) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(texts):
        hashes, first = shingle_sets(block)
        sizes = np.diff(first)
        full = np.flatnonzero(sizes)
        symbols = np.zeros((len(block), length), dtype=np.uint16)
        sums, xors = np.zeros(len(block), np.uint64), np.zeros(len(block), np.uint64)
        if len(full):
            begin = first[full]
            _minima(hashes, begin, symbols, full)
            sums[full] = np.add.reduceat(mix(hashes), begin)
            xors[full] = np.bitwise_xor.reduceat(hashes, begin)
        yield pa.RecordBatch.from_arrays(
            [ids.slice(block.first, len(block)), pa.array(sizes, pa.int64()), pa.array(sums.view(np.int64)),
             pa.array(xors.view(np.int64)), _packed(symbols)],
            names=["doc_id", "n_shingles", "sums", "xors", "signature"],
        )


def signatures(docs: DataFrame, length: int) -> DataFrame:
    """Set size, a 128-bit hash of the set and the signature of every text, of length symbols."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _signed(batch.column("doc_id"), batch.column("text"), length)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_shingles bigint, sums bigint, xors bigint, signature binary"
    )


def _fine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Longer signatures of texts that have shingles."""
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            hashes, first = shingle_sets(block)
            symbols = np.zeros((len(block), FINE_SYMBOLS), dtype=np.uint8)
            _minima(hashes, first[:-1], symbols, np.arange(len(block)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(block.first, len(block)), _packed(symbols)], names=["doc_id", "fine"]
            )


def _symbols(column: pa.Array, kind: type = np.uint16) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(len(column), -1)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every key under which a document is filed: a chunk with its allowed errors left out.

    place numbers the chunk and the symbols left out.
    """
    for whole in batches:
        for lo in range(0, whole.num_rows, BLOCK_ROWS):
            batch = whole.slice(lo, BLOCK_ROWS)
            chunks = _symbols(batch.column("signature")).astype(np.uint64).reshape(batch.num_rows, -1, CHUNK)
            for place in range(len(_KEPT) * chunks.shape[1]):
                n, chunk = divmod(place, chunks.shape[1])
                key = np.full(len(chunks), place + 1, dtype=np.uint64)
                for symbol in _KEPT[n]:
                    key = mix((key << np.uint64(16)) + key + chunks[:, chunk, symbol])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(np.full(len(key), place, np.int32)), batch.column("doc_id")],
                    names=["key", "place", "doc_id"],
                )


def _first_place(same: np.ndarray) -> np.ndarray:
    """The first place under which pairs meet, from which of their symbols are the same."""
    chunks = same.reshape(len(same), -1, CHUNK)
    return np.argmax(np.concatenate([chunks[:, :, kept].all(axis=2) for kept in _KEPT], axis=1), axis=1)


def _pairs(rows: pa.Table, distance: int) -> pa.RecordBatch:
    """Pairs of different components with close signatures, the longer ones within distance, in each run of equal (key, low, high).

    A pair that shares several keys is given under the first of them only.
    """
    key, low, high, place, block, doc, component = (
        rows.column(c).to_numpy() for c in ("key", "low", "high", "place", "block", "doc_id", "component")
    )
    new = (key[1:] != key[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])
    edge = np.concatenate([[0], np.flatnonzero(new) + 1, [len(key)]])
    symbols = _symbols(rows.column("signature"))
    fine = _symbols(rows.column("fine"), np.uint8)
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for lo, hi in zip(edge[:-1], edge[1:], strict=True):
        for i in range(lo, hi - 1):
            apart = component[i + 1 : hi] != component[i]
            if low[lo] != high[lo]:
                apart &= block[i + 1 : hi] != block[i]
            at = np.flatnonzero(apart) + i + 1
            same = symbols[at] == symbols[i]
            near = 2 * same.sum(axis=1) > symbols.shape[1]
            at, same = at[near], same[near]
            near = (fine[at] != fine[i]).sum(axis=1) <= distance
            at, same = at[near], same[near]
            if len(at):
                found = doc[at[_first_place(same) == place[lo]]]
                left.append(np.minimum(found, doc[i]))
                right.append(np.maximum(found, doc[i]))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], names=["a", "b"])


def _close_pairs(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """_pairs over sorted batches; a run of rows that goes on in the next batch is held back."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = np.ones(batch.num_rows, dtype=bool)
        for c in ("key", "low", "high"):
            values = batch.column(c).to_numpy()
            last &= values == values[-1]
        cut = int(np.argmax(last))
        if cut:
            yield _pairs(pa.Table.from_batches([*kept, batch.slice(0, cut)]), distance)
            kept = []
        elif kept and any(kept[0].column(c)[0] != batch.column(c)[0] for c in ("key", "low", "high")):
            yield _pairs(pa.Table.from_batches(kept), distance)
            kept = []
        kept.append(batch.slice(cut))
    if kept:
        yield _pairs(pa.Table.from_batches(kept), distance)


def confirmed(pairs: DataFrame, texts: DataFrame, least_percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    one, other = (texts.select(F.col("doc_id").alias(i), F.col("text").alias(t)) for i, t in (("a", "text_a"), ("b", "text_b")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for lo in range(0, whole.num_rows, 256):
                batch = whole.slice(lo, 256)
                sets: list[list[np.ndarray]] = [[], []]
                for side, name in enumerate(("text_a", "text_b")):
                    for block in text_blocks(batch.column(name)):
                        hashes, first = shingle_sets(block)
                        sets[side] += np.split(hashes, first[1:-1])
                linked = []
                for x, y in zip(*sets, strict=True):
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    linked.append(100 * common >= least_percent * (len(x) + len(y) - common))
                yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return pairs.join(one, "a").join(other, "b").select("a", "b", "text_a", "text_b").mapInArrow(run, "a bigint, b bigint")


def group_near_duplicates(spark: SparkSession, docs: DataFrame, least_percent: int = 85) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of docs (integer doc_id, text).

    Words are split at white space and compared without regard to the case of
    A-Z; a text of fewer than five words is one shingle.  Texts are linked from
    least_percent of shared shingles on, and component_id is the smallest
    doc_id reachable by links.  A null text, or one without words, has no
    shingles and is linked with nothing.  Rows that repeat a doc_id are judged
    alike; a row without a doc_id is kept and has no component.
    """
    signed = staged(spark, signatures(docs, signature_length(least_percent)), "signatures")
    full = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    same = ["sums", "xors", "n_shingles"]
    alike = staged(spark, full.groupBy(*same).agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")), "distinct-sets")

    keys = alike.select("doc_id", "signature").mapInArrow(_keys, "key bigint, place int, doc_id bigint")
    hubs = keys.groupBy("key").agg(F.min("doc_id").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = staged(spark, keys.join(hubs, "key"), "shared-keys")
    stars = staged(spark, shared.where("hub != doc_id").select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct(), "stars")
    members = staged(spark, shared.select("doc_id").distinct(), "members")
    texts = staged(spark, docs.select("doc_id", "text").join(small(members), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "texts")
    links = staged(spark, confirmed(stars, texts, least_percent), "star-links")
    grouped = components(spark, links)

    placed = shared.join(grouped, F.col("doc_id") == F.col("node"), "left").select(
        "key", "place", "doc_id", "n", F.coalesce("component", "doc_id").alias("component"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("key")
    unsure = placed.join(mixed, "key")
    fine = texts.join(unsure.select("doc_id").distinct(), "doc_id", "left_semi").mapInArrow(_fine, "doc_id bigint, fine binary")
    blocks = F.ceil(F.col("n") / BLOCK_ROWS)
    spread = (
        unsure.join(fine.join(alike.select("doc_id", "signature"), "doc_id"), "doc_id")
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
        .select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                "place", "block", "doc_id", "component", "signature", "fine")
    )
    distance = fine_distance(least_percent)
    rest = spread.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high").mapInArrow(
        lambda batches: _close_pairs(batches, distance), "a bigint, b bigint")
    rest = staged(spark, rest.join(stars, ["a", "b"], "left_anti"), "other-pairs")
    more = confirmed(rest, texts, least_percent)
    grouped = components(spark, links.union(more))

    classes = alike.join(grouped, F.col("doc_id") == F.col("node"), "left").select(
        *same, F.coalesce("component", "doc_id").alias("class"))
    found = signed.join(classes, same, "left")
    component = F.when(F.col("n_shingles") > 0, F.col("class")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), component)
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def group_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of every document of a table folder."""
    return group_near_duplicates(spark, read_table(spark, tables_dir, "documents"))
