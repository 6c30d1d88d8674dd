"""Benchmark decontamination over a positional inverted index.

A document is contaminated where ten consecutive words of a test item stand in
it.  The index holds postings (word, document, position) for the words worth
looking up: of every ten-word window of an item, the two words that are rarest
in the corpus.  A posting, less the word's offset within the item, says where
the item would begin in the document.  The lists of both words, shifted so, are
intersected; at the places left, the item's words are laid over the document's
words, which gives the exact phrases.  Rare words of an item that stand close together
without a common phrase are reported as a proximity match.

Everything is DataFrame work; the text is read three times (to count words, to
take postings, to compare) and joined only by document id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlake.llm.text import lower_ascii, small, staged
from eventlake.sources.storage import read_table

_NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _cut(text: Column) -> Column:
    """Words of a text between two empty strings."""
    return F.split(F.concat(F.lit(" "), lower_ascii(F.coalesce(text, F.lit(""))), F.lit(" ")), _NOT_WORD)


def _words(text: Column) -> Column:
    """Words of a text in order; none for a null text."""
    return F.filter(_cut(text), lambda w: w != "")


def _count(text: Column) -> Column:
    """Number of words of a text."""
    return F.greatest(F.size(_cut(text)) - 2, F.lit(0)).cast("long")


def choose_anchors(spark: SparkSession, docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """passage, word and offset of the two words of each window that the corpus has least often."""
    terms = items.select("passage", F.size("item").alias("n"), F.posexplode("item").alias("offset", "word"))
    vocabulary = staged(spark, terms.select("word").distinct(), "item-words")
    tokens = docs.select(F.explode(_cut(F.col("text"))).alias("word"))
    counts = staged(spark, tokens.join(small(vocabulary), "word").groupBy("word").count(), "word-counts")
    rated = terms.join(counts, "word", "left").select("*", F.struct(F.coalesce("count", F.lit(0)), "word", "offset").alias("rate"))
    ahead = Window.partitionBy("passage").orderBy("offset").rowsBetween(0, window - 1)
    rarest = rated.select("passage", "n", "offset", F.slice(F.array_sort(F.collect_list("rate").over(ahead)), 1, 2).alias("rarest"))
    begins = F.col("offset") <= F.greatest(F.col("n") - window, F.lit(0))
    chosen = rarest.where(begins).select("passage", F.explode("rarest").alias("rate"))
    return chosen.select("passage", F.col("rate.word").alias("word"), F.col("rate.offset").alias("offset")).distinct()


def find_items(
    spark: SparkSession, docs: DataFrame, benchmark: DataFrame, window: int = 10, near_words: int = 20, near_anchors: int = 3
) -> DataFrame:
    """Where test items stand in documents: a row per document and item.

    docs has doc_id and text, benchmark item_id and text.  Words are letters,
    digits and non-ASCII characters in a row, with A-Z lower-cased.  phrases
    lists the first position and length of each window of consecutive item
    words in the document (an item shorter than a window counts as one whole);
    near is true where near_anchors different rare words of the item lie within
    near_words words.  Rows without either are left out.  Null texts have no
    words; repeated rows of one doc_id or item_id give the same matches once.
    """
    items = benchmark.select("item_id", _words(F.col("text")).alias("item")).where("item_id IS NOT NULL AND size(item) > 0").distinct()
    items = staged(spark, items.withColumn("passage", F.monotonically_increasing_id()), "items")  # an item may have several
    anchors = staged(spark, choose_anchors(spark, docs, items, window), "anchors")
    looked_up = staged(spark, anchors.select("word").distinct(), "anchor-words")
    tokens = docs.where("doc_id IS NOT NULL").select("doc_id", F.posexplode(_cut(F.col("text"))).alias("pos", "word"))
    tokens = tokens.withColumn("pos", F.col("pos") - 1)
    postings = staged(spark, tokens.join(small(looked_up), "word"), "postings")

    placed = postings.join(small(anchors), "word").select("doc_id", "passage", "pos", "offset")
    by_pair = placed.groupBy("doc_id", "passage").agg(F.array_sort(F.collect_set(F.struct("pos", "offset"))).alias("found"))
    run = F.transform(
        F.sequence(F.lit(1), F.size("found") - near_anchors + 1), lambda i: F.slice("found", i, near_anchors)
    )
    close = F.exists(run, lambda r: (r[near_anchors - 1]["pos"] - r[0]["pos"] < near_words) & (
        F.size(F.array_distinct(F.transform(r, lambda x: x["offset"]))) == near_anchors))
    placed_at = F.array_sort(F.transform("found", lambda x: x["pos"] - x["offset"]))
    pairs = by_pair.join(small(items), "passage").select(
        "doc_id", "item_id", "item", placed_at.alias("at"),
        F.when(F.size("found") >= near_anchors, close).otherwise(False).alias("near"),
    )
    twice = F.filter("at", lambda place, i: (F.get("at", i + 1) == place) | (F.size("item") == 1))
    pairs = pairs.withColumn("places", F.array_distinct(twice)).where("near OR size(places) > 0")
    candidates = pairs.groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "item", "places", "near")).alias("candidates"))
    candidates = staged(spark, candidates, "candidates")

    # The words are computed once per document, then each candidate is compared within the row.
    texts = staged(spark, docs.select("doc_id", "text").join(small(candidates.select("doc_id")), "doc_id", "left_semi"), "candidate-texts")
    read = texts.join(candidates, "doc_id").select("doc_id", "candidates", F.array(_words(F.col("text"))).alias("held"))

    def phrases(words: Column, item: Column, place: Column) -> Column:
        """Beginnings of the windows that match with the item laid at a place (which may be before the text)."""
        width = F.least(F.size(item), F.lit(window))
        run = F.expr(f"repeat('1', {window})").substr(F.lit(1), width)
        agrees = F.array_join(F.transform(item, lambda w, i: F.when(F.get(words, place + i) == w, "1").otherwise("0")), "")

        def begins(same: Column) -> Column:
            at = F.filter(F.sequence(F.lit(0), F.size(item) - width), lambda i: same.substr(i + 1, width) == run)
            return F.transform(at, lambda i: F.struct((place + i).alias("start"), width.alias("length")))

        return F.flatten(F.transform(F.filter(F.array(agrees), lambda same: F.contains(same, run)), begins))

    compared = F.flatten(F.transform("held", lambda words: F.transform("candidates", lambda c: F.struct(
        c["item_id"].alias("item_id"), c["near"].alias("near"),
        F.array_distinct(F.flatten(F.transform(c["places"], lambda p: phrases(words, c["item"], p)))).alias("phrases"),
    ))))
    return read.select("doc_id", F.filter(compared, lambda c: c["near"] | (F.size(c["phrases"]) > 0)).alias("matches")).where("size(matches) > 0")


def covered(phrases: Column) -> Column:
    """How many positions some phrases (start, length) cover together."""
    zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    step = lambda acc, p: F.struct(
        (acc["n"] + F.greatest(p["start"] + p["length"] - F.greatest(acc["end"], p["start"]), F.lit(0))).alias("n"),
        F.greatest(acc["end"], p["start"] + p["length"]).alias("end"),
    )
    return F.aggregate(F.array_sort(phrases), zero, step, lambda acc: acc["n"])


def contamination(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: words, words inside item phrases, and the items found.

    n_near counts items with a proximity match and no phrase.  An item_id with
    several texts is one item.
    """

    def found(matches: str, wanted: Callable[[Column], Column]) -> Column:
        return F.array_sort(F.array_distinct(F.transform(F.filter(matches, wanted), lambda m: m["item_id"].cast("string"))))

    matches = find_items(spark, docs, benchmark).select(
        "doc_id",
        covered(F.array_distinct(F.flatten(F.transform("matches", lambda m: m["phrases"])))).alias("hit"),
        found("matches", lambda m: F.size(m["phrases"]) > 0).alias("items"),
        found("matches", lambda m: F.size(m["phrases"]) == 0).alias("near"),
    ).dropDuplicates(["doc_id"])
    counted = docs.select("doc_id", _count(F.col("text")).alias("n_words"))
    hit = F.coalesce("hit", F.lit(0)).cast("long")
    return counted.join(matches, "doc_id", "left").select(
        "doc_id", "n_words", hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce(F.size(F.array_except("near", "items")), F.lit(0)).cast("long").alias("n_near"), (hit > 0).alias("contaminated"),
    )


def check_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contamination of every document of a table folder by its benchmark table."""
    docs, benchmark = (read_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    return contamination(spark, docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated", "n_near",
    )
