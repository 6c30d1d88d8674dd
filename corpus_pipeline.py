"""From raw documents to token ids: quality, shared lines, near-duplicates, benchmark leaks, encoding.

``STAGES`` lists the stages in order.  Each takes (spark, docs, tables_dir) and
works on all documents that the stage before kept; all but the last return the
columns of documents.  ``run`` applies them to the documents table of a folder
and writes every stage's result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm import bpe, decontaminate, line_dedup, near_dup, quality
from eventlake.llm.text import small, staged
from eventlake.sources.storage import read_table


def _without(spark: SparkSession, docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """docs without the rows whose doc_id is in dropped; rows without a doc_id stay."""
    return docs.join(small(staged(spark, dropped.select("doc_id"), "dropped")), "doc_id", "left_anti").select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that break neither the base rule nor a rule enforced on their host."""
    return _without(spark, docs, quality.judge(spark, docs).where("NOT kept"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with lines that many of them share left only in the last."""
    cleaned = line_dedup.drop_shared_lines(spark, docs)
    length = F.when(F.col("n_dropped") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_alike(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, linked from four fifths of shared shingles on."""
    return _without(spark, docs, near_dup.group_near_duplicates(spark, docs, least_percent=80).where("NOT kept"))


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark table."""
    found = decontaminate.contamination(spark, docs, read_table(spark, tables_dir, "benchmark"))
    return _without(spark, docs, found.where("contaminated"))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document left, and the text they decode to."""
    texts = docs.select("doc_id", "lang", "source", "text")
    tokens = bpe.encode_and_decode(texts, bpe.default_vocabulary()).drop("text")
    return tokens.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality", keep_good),
    ("shared lines", drop_shared_lines),
    ("near-duplicates", keep_one_of_alike),
    ("benchmark leaks", drop_leaks),
    ("encoding", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the documents of a table folder through all stages."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(spark, stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
