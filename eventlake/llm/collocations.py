"""Phrases whose words keep company more than chance would have it.

How often every phrase of up to three words occurs is held in weighted acyclic
automata: from the start one arc per first word, from there one per second word
and one per third, each with the number of times it was taken.

* A task numbers the words of some texts, sorts its phrases and builds such
  automata from them, cut into ranges of a checksum of a phrase's first two words.
* All automata of a range are united: equal paths become one, with the sum of
  their weights.  They are added up bit by bit, so memory is bounded by the
  different phrases of a range, not by their number in the corpus.
* What is left are the paths with enough weight.  A phrase is then composed with
  them: the weights of its parts, which are at least its own, say how much more
  often its words stand together than apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.llm.text import PrefixHash, TextBlock, mix, staged, text_blocks, words
from eventlake.sources.storage import read_table

RANGE_BYTES = 4 << 20  # text whose phrases one range holds
BLOCK_BYTES = 4 << 20
UNITE_BYTES = 16 << 20
LEAST_COUNT = 10
SHARE_PERCENT = 50
TOP = 2000
UNKNOWN_LANGUAGE = "und"

_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BETWEEN = _BREAKS.copy()
_BETWEEN[[0x20, 0x09]] = True


def number_words(letters: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """A number for each of some words, given as their letters in a row, and the word of each number."""
    offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    coded = found.dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary


def _summed(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted different keys, the sum of each one's weights, and each key's place among them."""
    found, place = np.unique(keys, return_inverse=True)
    return found, np.bincount(place, weights, len(found)).astype(np.int64), place


def _cut(data: pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """The stretches of some bytes between each offset and the next."""
    pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), data])
    return pieces.cast(pa.binary())


@dataclass
class Automaton:
    """Arcs of the three levels.  word has the word of each number; arcs of a level are sorted by where they start."""

    word: pa.Array
    first: np.ndarray  # word of each arc from the start
    first_weight: np.ndarray
    second_from: np.ndarray  # word of the arc before
    second: np.ndarray
    second_weight: np.ndarray
    third_from: np.ndarray  # place of the arc before on the second level
    third: np.ndarray
    third_weight: np.ndarray

    @classmethod
    def build(cls, word: pa.Array, singles: tuple, pairs: tuple, triples: tuple) -> Automaton:
        """From phrases as (word, weight), (word, word, weight) and (place in pairs, word, weight), repeats and all."""
        n = max(len(word), 1)
        first, first_weight, _ = _summed(*singles)
        pair, second_weight, place = _summed(pairs[0] * n + pairs[1], pairs[2])
        triple, third_weight, _ = _summed(place[triples[0]] * n + triples[1], triples[2])
        return cls(word, first, first_weight, pair // n, pair % n, second_weight, triple // n, triple % n, third_weight)

    @classmethod
    def of_texts(cls, block: TextBlock) -> Automaton:
        """All phrases of some texts; none crosses a punctuation mark, a line break or a text's end."""
        block = block.lowered()
        found = words(block, _BETWEEN)
        inside = np.zeros(len(block.data) + 1, dtype=np.int8)
        inside[found.starts] += 1
        inside[found.ends] -= 1
        letters = block.data[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)]
        number, word = number_words(letters, found.ends - found.starts)
        piece = np.cumsum(_BREAKS[block.data])[found.starts] if len(number) else number
        joined = (piece[1:] == piece[:-1]) & (found.doc[1:] == found.doc[:-1])
        one = np.ones(len(number), dtype=np.int64)
        at = np.flatnonzero(joined)
        place = np.cumsum(joined) - 1
        both = np.flatnonzero(joined[:-1] & joined[1:])
        return cls.build(word, (number, one), (number[at], number[at + 1], one[at]), (place[both], number[both + 2], one[both]))

    def by_range(self, ranges: int) -> pa.RecordBatch:
        """The automaton cut into ranges, packed: one row for each range that has a phrase."""
        _, offsets, letters = self.word.buffers()
        offsets = np.frombuffer(offsets, np.int64)[self.word.offset : self.word.offset + len(self.word) + 1]
        data = np.frombuffer(letters, np.uint8) if letters is not None and letters.size else np.zeros(0, np.uint8)
        sums = PrefixHash(data).spans(offsets[:-1], offsets[1:])

        def range_of(checksum: np.ndarray) -> np.ndarray:
            return (((mix(checksum) >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)).astype(np.int64)

        single_range = range_of(sums[self.first])
        pair_range = range_of(sums[self.second_from] ^ mix(sums[self.second] + np.uint64(1)))
        singles, pairs = np.argsort(single_range, kind="stable"), np.argsort(pair_range, kind="stable")
        new_place = np.empty(len(pairs), dtype=np.int64)
        new_place[pairs] = np.arange(len(pairs))
        thirds = np.argsort(new_place[self.third_from], kind="stable")
        found = np.union1d(single_range, pair_range)
        bounds = np.append(found, ranges)
        single_cut, pair_cut = np.searchsorted(single_range[singles], bounds), np.searchsorted(pair_range[pairs], bounds)
        followers = np.bincount(self.third_from, minlength=len(pairs))[pairs]
        third_cut = np.concatenate([[0], np.cumsum(followers)])[pair_cut]
        spaced = pc.binary_join_element_wise(self.word, pa.scalar(b"", pa.large_binary()), pa.scalar(b" ", pa.large_binary()))

        def text(number: np.ndarray, cut: np.ndarray) -> pa.Array:
            taken = spaced.take(pa.array(number))
            _, ends, letters = taken.buffers()
            ends = np.frombuffer(ends, np.int64)[taken.offset :] if len(number) else np.zeros(1, np.int64)
            return _cut(letters or pa.py_buffer(b""), ends[cut])

        def packed(values: np.ndarray, cut: np.ndarray) -> pa.Array:
            return _cut(pa.py_buffer(values.astype("<u4")), cut * 4)

        both = np.stack([self.second_from[pairs], self.second[pairs]], axis=1).ravel()
        return pa.RecordBatch.from_pydict({
            "range": pa.array(found, pa.int32()),
            "singles": text(self.first[singles], single_cut), "single_weights": packed(self.first_weight[singles], single_cut),
            "pairs": text(both, 2 * pair_cut), "pair_weights": packed(self.second_weight[pairs], pair_cut),
            "followers": packed(followers, pair_cut),
            "thirds": text(self.third[thirds], third_cut), "third_weights": packed(self.third_weight[thirds], third_cut),
        })

    @classmethod
    def unpack(cls, rows: list[dict]) -> Automaton:
        """The automata of some packed rows as one; paths that several rows have are still apart."""
        def joined(name: str) -> bytes:
            return b"".join(r[name] for r in rows)

        text = np.frombuffer(joined("singles") + joined("pairs") + joined("thirds"), np.uint8)
        weights = [np.frombuffer(joined(c), "<u4").astype(np.int64) for c in ("single_weights", "pair_weights", "followers", "third_weights")]
        gaps = np.flatnonzero(text == 0x20)
        number, word = number_words(text[text != 0x20], np.diff(gaps, prepend=-1) - 1)
        first, both, third = np.split(number, np.cumsum([len(weights[0]), 2 * len(weights[1])]))
        return cls(word, first, weights[0], both[::2], both[1::2], weights[1], np.repeat(np.arange(len(weights[1])), weights[2]), third, weights[3])

    @classmethod
    def unite(cls, automata: list[Automaton]) -> Automaton:
        """One automaton with every path of some others, and the sum of its weights."""
        coded = pa.concat_arrays([a.word for a in automata]).dictionary_encode()
        numbers = np.split(coded.indices.to_numpy().astype(np.int64), np.cumsum([len(a.word) for a in automata])[:-1])
        before = np.cumsum([0, *(len(a.second) for a in automata)])
        each = list(zip(automata, numbers, before, strict=False))
        return cls.build(
            coded.dictionary,
            (np.concatenate([n[a.first] for a, n, _ in each]), np.concatenate([a.first_weight for a in automata])),
            (np.concatenate([n[a.second_from] for a, n, _ in each]), np.concatenate([n[a.second] for a, n, _ in each]),
             np.concatenate([a.second_weight for a in automata])),
            (np.concatenate([a.third_from + b for a, _, b in each]), np.concatenate([n[a.third] for a, n, _ in each]),
             np.concatenate([a.third_weight for a in automata])),
        )

    def heavy_paths(self, least: int) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Phrases of at least that weight, words joined by spaces, with their number of words and weights."""
        levels = [
            (self.first_weight, [self.first]),
            (self.second_weight, [self.second_from, self.second]),
            (self.third_weight, [self.second_from[self.third_from], self.second[self.third_from], self.third]),
        ]
        phrases, sizes, weights = [], [], []
        for weight, path in levels:
            kept = np.flatnonzero(weight >= least)
            parts = [self.word.take(pa.array(w[kept])).to_pylist() for w in path]
            phrases += [b" ".join(p).decode() for p in zip(*parts, strict=True)]
            sizes.append(np.full(len(kept), len(path)))
            weights.append(weight[kept])
        return phrases, np.concatenate(sizes), np.concatenate(weights)


PACKED = ("range int, singles binary, single_weights binary, pairs binary, pair_weights binary, followers binary, "
          "thirds binary, third_weights binary, lang string")


def count_phrases(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """Phrases of one to three words that occur at least that often in a language: lang, phrase, words and weight.

    A phrase of no words has the number of all words of the language; it may come in several rows.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = size // RANGE_BYTES + 1

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column("lang").unique().to_pylist():
                texts = batch.column("text").filter(pc.equal(batch.column("lang"), lang))
                for block in text_blocks(texts, BLOCK_BYTES):
                    packed = Automaton.of_texts(block).by_range(ranges)
                    yield packed.append_column("lang", pa.array([lang] * len(packed), pa.string()))

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for i in range(len(b)) for r in b.slice(i, 1).to_pylist())
        for (_, lang), group in groupby(rows, key=lambda r: (r["range"], r["lang"])):
            whole, waiting, size = [], [], 0
            for r in group:
                waiting.append(r)
                size += len(r["pairs"]) + len(r["thirds"])
                if size > UNITE_BYTES:
                    whole, waiting, size = [Automaton.unite([*whole, Automaton.unpack(waiting)])], [], 0
            found = Automaton.unite([*whole, Automaton.unpack(waiting)])
            phrases, sizes, weights = found.heavy_paths(least)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * (len(phrases) + 1), pa.string()), "phrase": pa.array(["", *phrases], pa.string()),
                "words": pa.array([0, *sizes], pa.int32()), "weight": pa.array([found.first_weight.sum(), *weights], pa.int64()),
            })

    texts = docs.select("text", F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"))
    packed = texts.mapInArrow(build, PACKED)
    return packed.repartitionById(ranges, F.col("range")).sortWithinPartitions("range", "lang").mapInArrow(
        unite, "lang string, phrase string, words int, weight bigint")


def find_collocations(
    spark: SparkSession, docs: DataFrame, least: int = LEAST_COUNT, share_percent: int = SHARE_PERCENT, top: int = TOP
) -> DataFrame:
    """Each language's phrases of two or three words whose words belong together most.

    docs has text and lang (null: ``und``).  A-Z are lower-cased; phrases don't
    cross ``.,;:!?`` or line breaks.  A phrase that occurs a times, cut in two parts
    that occur l and r times, scores floor(1000000 * a * a / (l * r)); its lowest
    score counts, of equal ones that with the shorter first part.  A phrase is
    left out when a longer one that occurs ``share_percent`` of its times or more
    holds it.  Columns: lang, rank, phrase, a, l, r, n (all words of the language)
    and score.  Null and empty texts have no phrases; an empty table gives no rows.
    """
    counted = staged(spark, count_phrases(docs, least), "phrases")
    totals = counted.where("words = 0").groupBy("lang").agg(F.sum("weight").alias("n"))
    known = counted.where("words > 0")
    cuts = known.where("words > 1").select("lang", "phrase", "words", F.col("weight").alias("a"), F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
    cuts = cuts.withColumn("head", F.expr("substring_index(phrase, ' ', k)"))
    cuts = cuts.withColumn("tail", F.expr("substring(phrase, length(head) + 2)"))
    # Composing a phrase with the automata is a join on the paths of its parts; parts are at least as frequent as the phrase.
    for part, weight in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(part), F.col("weight").alias(weight)), ["lang", part])
    cuts = staged(spark, cuts, "phrase-parts")

    a, l, r = (F.col(c).cast("decimal(15,0)") for c in "alr")
    exact = cuts.withColumns({"over": a * a * F.lit(1_000_000).cast("decimal(7,0)"), "under": l * r})
    scored = exact.withColumn("score", F.expr("over div under"))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    held = F.explode(F.array(F.struct(F.col("head").alias("phrase"), F.col("l").alias("times")), F.struct(F.col("tail").alias("phrase"), F.col("r").alias("times"))))
    held = cuts.where("words > 2").select("lang", "a", held.alias("part")).where(100 * F.col("a") >= share_percent * F.col("part.times"))
    left = lowest.join(held.select("lang", "part.phrase").distinct(), ["lang", "phrase"], "left_anti")
    best = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The foremost phrases of every language in the documents of a table folder."""
    return find_collocations(spark, read_table(spark, tables_dir, "documents"))
