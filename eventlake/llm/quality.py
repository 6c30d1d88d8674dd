"""Quality rules judged per host.

A single odd page on a good host is worth keeping; the same page on a host
that produces little else is not.  Each document is measured once, rule
failures are added up per host, and each host's failure rate is shrunk
towards the rate of all hosts with a beta prior fitted to the hosts
themselves, so a host with three documents is not condemned by one failure.
A rule is then enforced on the hosts whose shrunken rate reaches a limit.
A document goes if it fails an enforced rule, or the base rule that holds
everywhere.  A document that fails no rule always stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.text import PrefixHash, TextBlock, lines, mix, staged, text_blocks, words
from eventlake.sources.storage import read_table

_SYMBOL = np.zeros(256, dtype=np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules; shares are of a document's words or lines."""

    least_words: int = 50
    most_repeated_percent: int = 50  # base rule: words in repeated 3-word windows
    symbols_per_word: float = 0.1
    dup_line_share: float = 0.3
    repeat_share: float = 0.2
    least_word_chars: float = 3.0
    most_word_chars: float = 12.0
    enforce_from: float = 0.02  # shrunken failure rate from which a host's rule is enforced

    def base(self) -> Column:
        return (F.col("n_words") < self.least_words) | (
            100 * F.col("n_repeat_words") > self.most_repeated_percent * F.col("n_words")
        )

    def by_host(self) -> dict[str, Column]:
        """Rules enforced only on hosts that break them often."""
        n, mean = F.col("n_words"), F.col("word_chars") / F.greatest(F.col("n_words"), F.lit(1))
        return {
            "symbols": F.col("n_symbols") > self.symbols_per_word * n,
            "dup_lines": F.col("n_dup_lines") > self.dup_line_share * F.col("n_lines"),
            "repeats": F.col("n_repeat_words") > self.repeat_share * n,
            "word_length": (n > 0) & ((mean < self.least_word_chars) | (mean > self.most_word_chars)),
        }


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per key: whether it occurs twice or more, and whether it occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    later, twice = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    later[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, later


def _measure(block: TextBlock) -> np.ndarray:
    """One row of MEASURES for each text of a block."""
    n = len(block)
    hashes = PrefixHash(block.data)
    found, rows = words(block), lines(block)
    own = mix(np.arange(1, n + 1, dtype=np.uint64))  # keeps equal spans of different texts apart

    inside = np.zeros(len(block.data) + 1, dtype=np.int64)
    np.cumsum((block.data & 0xC0) != 0x80, out=inside[1:])
    chars = np.bincount(found.doc, inside[found.ends] - inside[found.starts], n)
    np.cumsum(_SYMBOL[block.data], out=inside[1:])
    symbols = inside[block.offsets[1:]] - inside[block.offsets[:-1]]

    word = hashes.spans(found.starts, found.ends)
    covered = np.zeros(len(word), dtype=bool)
    if len(word) > 2:
        at = np.flatnonzero(found.doc[2:] == found.doc[:-2])
        three = (word[at] * np.uint64(3) + word[at + 1]) * np.uint64(5) + word[at + 2]
        twice, _ = _repeated(mix(three ^ own[found.doc[at]]))
        for shift in range(3):
            covered[at[twice] + shift] = True

    with_word = np.searchsorted(found.starts, rows.ends) > np.searchsorted(found.starts, rows.starts)
    starts, ends, doc = rows.starts[with_word], rows.ends[with_word], rows.doc[with_word]
    _, later = _repeated(mix(hashes.spans(starts, ends) ^ own[doc]))
    return np.stack([
        found.counts(), chars.astype(np.int64), symbols, np.bincount(doc[later], minlength=n),
        np.bincount(found.doc[covered], minlength=n), np.bincount(doc, minlength=n),
    ])


def measure(docs: DataFrame) -> DataFrame:
    """doc_id, host and the measures of every text.

    A null text has no words.  Words are runs of characters other than space
    and the five ASCII control spaces; n_lines counts lines with a word.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_measure(block) for block in text_blocks(batch.column("text"))]
            table = np.concatenate(found, axis=1) if found else np.zeros((len(MEASURES), 0), np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("host"), *(pa.array(x, pa.int64()) for x in table)],
                names=["doc_id", "host", *MEASURES],
            )

    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("host"), "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {id_type}, host string, " + ", ".join(f"{m} bigint" for m in MEASURES))


def host_rates(failures: DataFrame, rules: list[str]) -> DataFrame:
    """Each host's shrunken failure rate per rule, from rows of host, n and one failure count per rule.

    The prior of a rule has the mean of all documents and a strength taken
    from how much hosts differ beyond chance; only its few sums reach the driver.
    """
    total = failures.agg(
        F.sum("n").alias("n"), F.sum(F.col("n").cast("double") ** 2).alias("squares"), F.count(F.lit(1)).alias("hosts"),
        *(F.sum(r).alias(r) for r in rules),
        *(F.sum(F.col(r).cast("double") ** 2 / F.col("n")).alias(f"{r}_spread") for r in rules),
    ).first()
    out = [F.col("host"), F.col("n")]
    for r in rules:
        n = total["n"] or 1
        mean = (total[r] or 0) / n
        chance = mean * (1 - mean)
        beyond = (total[f"{r}_spread"] or 0) - n * mean**2 - (total["hosts"] - 1) * chance
        between = beyond / max(n - (total["squares"] or 0) / n, 1.0)
        strength = min(max(chance / between - 1, 1.0), 1e6) if between > 0 else 1e6
        out.append(((F.col(r) + mean * strength) / (F.col("n") + strength)).alias(r))
    return failures.select(*out)


def judge(spark: SparkSession, docs: DataFrame, rules: QualityRules | None = None) -> DataFrame:
    """One row per document: its measures, base_failed, failed_rules and kept.

    docs needs doc_id, text and source (the host); other columns are ignored.
    Documents without a source are judged together as one host.  Repeated
    rows are judged row by row, and an empty table gives an empty result.
    """
    rules = rules or QualityRules()
    checks = rules.by_host()
    measured = staged(spark, measure(docs), "quality")
    flagged = measured.select("*", rules.base().alias("base_failed"), *(c.alias(f"fails_{r}") for r, c in checks.items()))
    failures = flagged.groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), *(F.sum(F.col(f"fails_{r}").cast("long")).alias(r) for r in checks)
    )
    # Stored, so that Spark copies a short list of hosts, or splits the documents of a large one.
    enforced = staged(spark, host_rates(failures, list(checks)).select(
        "host", *((F.col(r) >= rules.enforce_from).alias(f"enforce_{r}") for r in checks)
    ), "host-rules")
    broken = F.array_compact(F.array(*(
        F.when(F.col(f"fails_{r}") & F.col(f"enforce_{r}"), F.lit(r)) for r in checks
    )))
    return flagged.join(enforced, "host").select(
        "doc_id", *MEASURES, "base_failed", broken.alias("failed_rules"),
        (~F.col("base_failed") & (F.size(broken) == 0)).alias("kept"),
    )


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdict of every document of a table folder."""
    return judge(spark, read_table(spark, tables_dir, "documents"))
