"""Language-model scores of documents from a sharded n-gram trie.

The model is a bigram model with Dirichlet smoothing, learned from nine tenths
of the documents: P(w | u) = (c(u, w) + m p(w)) / (c(u) + m), with p the smoothed
unigram model.  Its logarithm is a sum of a part that needs the counts of w and of
(u, w), and a part that needs the count of u alone, so every token can be scored
where the counts of its own word are.

Tokens therefore travel once, packed, to the shard of their word.  Words so
frequent that they would fill a shard are spread over all shards by the word
before them.  Each shard builds a trie of its training tokens: the words in
order, an Elias-Fano coded pointer to the words seen before each, and the gain of
each such pair over the unigram model in 256 steps.  The levels lie in a
memory-mapped file that disappears with the task.  The shard's tokens, held-out
ones included, are then looked up and their scores added up per document.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.text import PrefixHash, mix, text_blocks, words
from eventlake.sources.storage import read_table

END = np.uint64(0xE0F)  # closes every text, and stands before the first word
SHARD_BYTES = 16 << 20  # text whose tokens one shard holds
BLOCK_BYTES = 4 << 20
STRENGTH = 2000.0
STEPS = 256


class EliasFano:
    """A rising sequence of integers: low bits packed, high bits in unary."""

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray) -> None:
        self.count, self.low_bits, self.low, self.high = count, low_bits, low, high
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(high), dtype=np.int64)])

    @staticmethod
    def pack(values: np.ndarray) -> tuple[int, int, np.ndarray, np.ndarray]:
        """Element count, low bits per element, and the two byte arrays."""
        n, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (max(top, 1) // max(n, 1)).bit_length() - 1)
        lows = (values[:, None] >> np.arange(low_bits)) & 1
        high = np.zeros((top >> low_bits) + n + 1, dtype=np.uint8)
        high[(values >> low_bits) + np.arange(n)] = 1
        return n, low_bits, np.packbits(lows.astype(np.uint8).ravel(), bitorder="little"), np.packbits(high, bitorder="little")

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        """Values at the given positions."""
        byte = np.searchsorted(self.before, at, side="right") - 1
        bits = np.unpackbits(self.high[byte][:, None], axis=1, bitorder="little")
        nth = (at - self.before[byte] + 1)[:, None]
        inside = np.argmax(np.cumsum(bits, axis=1) == nth, axis=1)
        value = (byte * 8 + inside - at) << self.low_bits
        for bit in range(self.low_bits):
            place = at * self.low_bits + bit
            value |= ((self.low[place >> 3] >> (place & 7).astype(np.uint8)) & 1).astype(np.int64) << bit
        return value


class Trie:
    """Words, the words before them and the gain of each pair, in one memory-mapped file."""

    def __init__(self, word: np.ndarray, before: np.ndarray, smoothing: dict[str, np.ndarray | float]) -> None:
        """word and before are the training tokens; smoothing has the hot words' counts and the ratio m / Z."""
        self.words, own = np.unique(word, return_inverse=True)
        pairs, counts = np.unique((own.astype(np.uint64) << np.uint64(32)) | before, return_counts=True)
        pair_word = (pairs >> np.uint64(32)).astype(np.int64)
        self.counts = np.bincount(own, minlength=len(self.words)).astype(np.int64)
        self.counts = known_counts(self.words, self.counts, smoothing)
        gain = np.log10(1 + counts / (smoothing["ratio"] * (self.counts[pair_word] + 0.1)))
        self.scale = float(gain.max()) / (STEPS - 1) if len(gain) else 1.0
        pointers = np.searchsorted(pair_word, np.arange(len(self.words) + 1))
        n, low_bits, low, high = EliasFano.pack(pointers)
        levels = (low, high, (pairs & np.uint64(0xFFFFFFFF)).astype(np.uint32), np.rint(gain / self.scale).astype(np.uint8))
        self.file = tempfile.TemporaryFile()
        mapped = []
        for level in levels:
            self.file.write(b"\0" * (-self.file.tell() % 8))
            mapped.append((self.file.tell(), len(level), level.dtype))
            self.file.write(level.tobytes())
        self.file.flush()
        low, high, self.befores, self.gains = (
            np.memmap(self.file, dtype=kind, mode="r", offset=start, shape=(size,)) if size else np.zeros(0, kind)
            for start, size, kind in mapped
        )
        self.pointers = EliasFano(n, low_bits, low, high)

    def find(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each word, and whether it is there."""
        if not len(self.words):
            return np.zeros(len(word), np.int64), np.zeros(len(word), dtype=bool)
        at = np.minimum(np.searchsorted(self.words, word), len(self.words) - 1)
        return at, self.words[at] == word

    def gain(self, at: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Gain of each (word's place, word before): a binary search among that word's own successors."""
        own, which = np.unique(at, return_inverse=True)
        low, high = self.pointers[own][which], self.pointers[own + 1][which]
        end = high.copy()
        while (open_ := low < high).any():
            middle = (low + high) >> 1
            less = self.befores[np.minimum(middle, len(self.befores) - 1)] < before
            low = np.where(open_ & less, middle + 1, low)
            high = np.where(open_ & ~less, middle, high)
        place = np.minimum(low, max(len(self.befores) - 1, 0))
        there = (low < end) & (self.befores[place] == before)
        return np.where(there, self.gains[place] * self.scale, 0.0)


def known_counts(word: np.ndarray, counts: np.ndarray, smoothing: dict) -> np.ndarray:
    """Counts with those of hot words, of which a shard sees only a part, put right."""
    hot = smoothing["hot"]
    if not len(hot):
        return counts
    at = np.minimum(np.searchsorted(hot, word), len(hot) - 1)
    return np.where(hot[at] == word, smoothing["hot_counts"][at], counts)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every token of some texts, ends included."""
    hashes, docs = [], []
    for block in text_blocks(texts):
        block = block.lowered()
        found = words(block)
        word = PrefixHash(block.data).spans(found.starts, found.ends)
        hashes.append(np.insert(word, found.first[1:], END))
        docs.append(np.insert(found.doc, found.first[1:], np.arange(len(block))) + block.first)
    return np.concatenate(hashes), np.concatenate(docs)


def _shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    return (((hashes >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)).astype(np.uint32)


@dataclass
class Counts:
    """What all training tokens come to: their number, distinct words, and words too frequent for one shard."""

    tokens: int
    distinct: int
    hot: np.ndarray
    hot_counts: np.ndarray


def count_tokens(docs: DataFrame, shards: int) -> Counts:
    """Count the training tokens of docs (text, held_out).

    Each task adds up its own words first; only sums and the words that fill
    more than a shard's share, fewer than there are shards, reach the driver.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            word, own = np.unique(np.concatenate([w for w, _ in held]), return_inverse=True)
            return word, np.bincount(own, np.concatenate([c for _, c in held]), len(word)).astype(np.int64)

        def rows() -> pa.RecordBatch:
            word, count = merged()
            cut = np.searchsorted(_shard_of(word, shards), np.arange(shards + 1))
            return pa.RecordBatch.from_arrays([
                pa.array(range(shards), pa.int32()), *(pa.array([x[a:b].tobytes() for a, b in zip(cut, cut[1:])], pa.binary())
                                                       for x in (word, count))], names=["shard", "words", "counts"])

        for batch in batches:
            learned = batch.column("text").filter(pc.invert(batch.column("held_out")))
            for block in text_blocks(learned, BLOCK_BYTES):
                held.append(np.unique(_tokens(learned.slice(block.first, len(block)))[0], return_counts=True))
                if len(held) > 8:
                    held[:] = [merged()]
                if len(held[0][0]) > 1_500_000:
                    yield rows()
                    held.clear()
        if held:
            yield rows()

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((r["shard"], r["words"], r["counts"]) for b in batches for r in b.to_pylist())
        for _, group in groupby(rows, key=lambda r: r[0]):
            parts = list(group)
            word, own = np.unique(np.frombuffer(b"".join(p[1] for p in parts), np.uint64), return_inverse=True)
            count = np.bincount(own, np.frombuffer(b"".join(p[2] for p in parts), np.int64), len(word)).astype(np.int64)
            hot = np.flatnonzero(count * 8 > count.sum())
            yield pa.RecordBatch.from_arrays(
                [pa.array([count.sum()], pa.int64()), pa.array([len(word)], pa.int64()),
                 pa.array([word[hot].tobytes()]), pa.array([count[hot].tobytes()])],
                names=["tokens", "distinct", "hot", "hot_counts"])

    parts = docs.select("text", "held_out").mapInArrow(partial, "shard int, words binary, counts binary")
    sums = parts.repartition(shards, "shard").sortWithinPartitions("shard").mapInArrow(
        total, "tokens bigint, distinct bigint, hot binary, hot_counts binary").collect()
    tokens = sum(r["tokens"] for r in sums)
    hot = np.frombuffer(b"".join(bytes(r["hot"]) for r in sums), np.uint64)
    count = np.frombuffer(b"".join(bytes(r["hot_counts"]) for r in sums), np.int64)
    over = np.flatnonzero(count * 2 * shards > tokens)
    over = over[np.argsort(hot[over])]
    return Counts(tokens, sum(r["distinct"] for r in sums), hot[over], count[over])


PACKED = "shard int, block bigint, words binary, runs binary, befores binary, docs binary, texts binary, held_out binary, ids binary"
SCORED = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
PARTS = "block bigint, ids binary, texts binary, n_tokens binary, n_known binary, base_score binary, gain binary"


def _narrow(numbers: np.ndarray) -> np.ndarray:
    """Whole numbers from 0 on in the fewest bytes that hold them all."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))


def _widen(packed: bytes, count: int) -> np.ndarray:
    """count numbers that were packed by _narrow."""
    return np.frombuffer(packed, f"<u{max(1, len(packed) // max(count, 1))}")


def _pack(shards: int, hot: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokens of each block by shard: distinct words with run lengths, words before, and texts.

    A shard hears only of the texts that have a token there, by their number in
    the block.  The block's ids travel once, with one of its rows.
    """
    names = [c.split(" ")[0] for c in PACKED.split(", ")]
    for batch in batches:
        all_ids, all_held = batch.column("doc_id"), np.array(batch.column("held_out").to_pylist(), dtype=np.uint8)
        for block in text_blocks(batch.column("text"), BLOCK_BYTES):
            word, doc = _tokens(batch.column("text").slice(block.first, len(block)))
            before = np.concatenate([[END], word[:-1]])
            place = word.copy()
            if len(hot):
                spread = hot[np.minimum(np.searchsorted(hot, word), len(hot) - 1)] == word
                place[spread] = mix(word[spread] ^ mix(before[spread]))
            shard = _shard_of(place, shards)
            order = np.argsort(word)
            order = order[np.argsort(shard[order].astype(np.uint16 if shards < 65536 else np.uint32), kind="stable")]
            word, doc, shard = word[order], doc[order], shard[order]
            before = (mix(before) >> np.uint64(32)).astype(np.uint32)[order]
            ids = all_ids.slice(block.first, len(block)).to_numpy().astype(np.int64)
            held = all_held[block.first : block.first + len(block)]
            cut = np.flatnonzero(np.concatenate([[True], shard[1:] != shard[:-1], [True]]))
            key = int(PrefixHash(ids.view(np.uint8)).spans(np.array([0]), np.array([ids.nbytes])).view(np.int64)[0])
            rows: list[list] = [[] for _ in names]
            for i, (lo, hi) in enumerate(zip(cut, cut[1:])):
                texts, own = np.unique(doc[lo:hi], return_inverse=True)
                first = np.flatnonzero(np.concatenate([[True], word[lo + 1 : hi] != word[lo : hi - 1]]))
                runs = np.diff(np.append(first, hi - lo)).astype(np.uint32)
                carried = ids if i == key % (len(cut) - 1) else ids[:0]
                values = (word[lo:hi][first], runs, before[lo:hi], _narrow(own), _narrow(texts), held[texts], carried)
                for column, value in zip(rows, (int(shard[lo]), key, *(v.tobytes() for v in values)), strict=True):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[0], pa.int32()), pa.array(rows[1], pa.int64()), *(pa.array(c, pa.binary()) for c in rows[2:])], names=names)


def _score(found: Counts, strength: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build each shard's trie, look all its tokens up and add their scores up per text.

    The sums of a block's texts stay packed in one row; texts without a token in the shard have none.
    """
    total = found.tokens + 0.1 * (found.distinct + 1)
    smoothing = {"hot": found.hot, "hot_counts": found.hot_counts, "ratio": strength / total}
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, group in groupby(rows, key=lambda r: r["shard"]):
        blocks = []
        for r in group:
            held, before = np.frombuffer(r["held_out"], bool), np.frombuffer(r["befores"], np.uint32)
            doc = _widen(r["docs"], len(before))
            blocks.append((np.frombuffer(r["words"], np.uint64), np.frombuffer(r["runs"], np.uint32), before, doc, r, held))
        learned = [~held[doc] for _, _, _, doc, _, held in blocks]
        trie = Trie(np.concatenate([np.repeat(w, n)[t] for (w, n, *_), t in zip(blocks, learned, strict=True)]),
                    np.concatenate([b[2][t] for b, t in zip(blocks, learned, strict=True)]), smoothing)
        for word, runs, before, doc, r, held in blocks:
            at, there = trie.find(word)
            count = known_counts(word, np.where(there, trie.counts[at] if len(trie.counts) else 0, 0), smoothing)
            base = np.log10((count + 0.1) / total)
            context = -np.log10(1 + count / strength)
            gain = np.zeros(len(before))
            known = np.repeat(there, runs)
            gain[known] = trie.gain(np.repeat(at, runs)[known], before[known])
            n = len(held)
            out = (_narrow(np.bincount(doc, minlength=n)), _narrow(np.bincount(doc, np.repeat(count > 0, runs), n).astype(np.int64)),
                   np.bincount(doc, np.repeat(base, runs), n), np.bincount(doc, np.repeat(context, runs) + gain, n).astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r["block"]], pa.int64()), *(pa.array([x], pa.binary()) for x in (r["ids"], r["texts"], *(o.tobytes() for o in out)))],
                names=[c.split(" ")[0] for c in PARTS.split(", ")])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the shards' sums of each block; rows come sorted by block."""
    names = [c.split(" ")[0] for c in SCORED.split(", ")]
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, group in groupby(rows, key=lambda r: r["block"]):
        parts = list(group)
        # Blocks of repeated rows have the same key and ids; together they are scored as one.
        ids = np.frombuffer(next(r["ids"] for r in parts if r["ids"]), np.int64)
        counts, scores = np.zeros((2, len(ids)), np.int64), np.zeros((2, len(ids)))
        for r in parts:
            base, gain = np.frombuffer(r["base_score"], np.float64), np.frombuffer(r["gain"], np.float32)
            texts = _widen(r["texts"], len(base))
            for sums, part in zip(counts, ("n_tokens", "n_known"), strict=True):
                sums[texts] += _widen(r[part], len(base))
            scores[0, texts] += base
            scores[1, texts] += base + gain
        yield pa.RecordBatch.from_arrays([pa.array(ids), *map(pa.array, counts), *map(pa.array, scores)], names=names)


def score(docs: DataFrame, strength: float = STRENGTH) -> DataFrame:
    """Scores of every text under a model of the texts that are not held out.

    docs has an integer doc_id, and text; a text is held out when the CRC-32 of
    its id in decimal divides by ten.  Tokens are words between white space with
    A-Z lower-cased, then one end; a null or empty text is an end alone.
    base_score is the unigram model's log10 probability, score the bigram
    model's.  Rows that share a doc_id, or lack one, are scored as one text.
    """
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", held_out.alias("held_out"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(4, -(-size // SHARD_BYTES))
    found = count_tokens(rows, shards)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack(shards, found.hot, batches)

    def score_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _score(found, strength, batches)

    packed = rows.withColumn("doc_id", F.coalesce("doc_id", F.lit(-(2**63)))).mapInArrow(pack, PACKED)
    scored = packed.repartition(shards, "shard").sortWithinPartitions("shard").mapInArrow(score_shard, PARTS)
    whole = scored.repartition("block").sortWithinPartitions("block").mapInArrow(_add_up, SCORED)
    sums = whole.groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")))
    doc_id = F.when(F.col("doc_id") != -(2**63), F.col("doc_id"))
    return sums.select(doc_id.alias("doc_id"), "n_tokens", "n_known", F.lit(found.tokens).cast("bigint").alias("train_tokens"),
                       "base_score", "score").withColumn("held_out", held_out)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of every document of a table folder."""
    return score(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
