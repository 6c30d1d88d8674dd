"""URL verdicts from many pattern rules, looked up by their rarest literal word.

Running every rule on every address costs rules times addresses.  Instead each
rule is filed under one literal word that any matching address must contain,
the one that is rarest among the addresses.  The words of an address fetch the
few rules filed under them, and only those run their regular expression.

Two kinds of rules: host rules, which name a host (with its subdomains) and the
start of a path, and pattern rules, which are regular expressions over the whole
address.  The longest fitting host rule decides; without one, an address is
blocked if any pattern rule fits and allowed otherwise.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.text import lower_ascii
from eventlake.sources.storage import read_table

_NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RULE_SCHEMA = "rule string, by_host boolean, verdict string, pattern string, words array<string>"


@dataclass(frozen=True)
class HostRule:
    """Fits a host and its subdomains where the path starts with the rule's path."""

    host: str
    path: str
    verdict: str

    def row(self) -> tuple:
        # The last word of the path may go on in the address, so only closed words are looked up.
        closed = re.split(_NOT_WORD, self.path.lower())[:-1]
        words = [w for w in re.split(_NOT_WORD, self.host.lower()) + closed if w]
        pattern = rf"\A(?:[^/?#]*\.)?{re.escape(self.host.lower())}{'(?=[/?#]|$)' if not self.path else re.escape(self.path)}"
        return self.host + self.path, True, self.verdict, pattern, words


@dataclass(frozen=True)
class PatternRule:
    """Blocks addresses (host in lower case, path, query and fragment) that hold a pattern.

    words are whole words that every fitting address contains; without any,
    the rule runs on every address.
    """

    name: str
    pattern: str
    words: tuple[str, ...] = ()

    def row(self) -> tuple:
        return self.name, False, "block", self.pattern, [w.lower() for w in self.words]


#: Pages that repeat another page or hold no prose of their own.
COMMON_PATTERNS = (
    PatternRule("referral", r"[?&]ref=", ("ref",)),
    PatternRule("campaign", r"[?&]utm_[a-z]+=", ("utm",)),
    PatternRule("session", r"[?&;](?:sid|sessionid|phpsessid|jsessionid)=", ()),
    PatternRule("login", r"/login(?:[/?#.]|$)", ("login",)),
    PatternRule("cart", r"/cart(?:[/?#.]|$)", ("cart",)),
    PatternRule("print", r"[?&]print=", ("print",)),
)

HOST_RULES = (
    HostRule("com", "/", "allow"),
    HostRule("example.com", "/en/", "block"),
    HostRule("www.example.com", "/en/", "allow"),
    HostRule("net", "/es/", "block"),
    HostRule("net", "/fr/", "block"),
)


def _words(address: Column) -> Column:
    """Distinct words of an address, and the empty word, under which rules without words are filed."""
    return F.array_union(F.array_distinct(F.split(lower_ascii(address), _NOT_WORD)), F.array(F.lit("")))


def file_rules(rules: DataFrame, words: DataFrame) -> DataFrame:
    """Add word to each rule: the rarest of its words among the addresses' words (column word)."""
    wanted = rules.select("rule", "pattern", F.explode("words").alias("word"))
    seen = words.join(wanted.select("word").distinct(), "word").groupBy("word").count()
    rarest = wanted.join(seen, "word", "left").groupBy("rule", "pattern").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), F.col("word"))).alias("best")
    )
    return rules.join(rarest, ["rule", "pattern"], "left").select(
        "rule", "by_host", "verdict", "pattern", F.coalesce("best.word", F.lit("")).alias("word")
    )


def judge_urls(spark: SparkSession, pages: DataFrame, rules: list[HostRule | PatternRule]) -> DataFrame:
    """Add host, path, rule, verdict and patterns to pages, judged by the column url.

    The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the
    end, with A-Z lower-cased; the path follows it up to ``?``, ``#`` or the
    end.  A null url or one without ``://`` has neither and is allowed.  rule
    is the deciding host rule (of two alike, the one that blocks), or null;
    patterns lists the pattern rules that fit.  Each distinct url is judged
    once, and every row of pages returns; columns of these names are replaced.
    """
    made = ("host", "path", "rule", "verdict", "patterns")
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)"))
    host = lower_ascii(F.regexp_extract(rest, r"\A([^/?#]*)", 1))
    tail = F.regexp_extract(rest, r"(?s)\A[^/?#]*(.*)", 1)

    urls = pages.select("url").distinct().where(rest.isNotNull()).select("url", F.concat(host, tail).alias("address"))
    words = urls.select("url", "address", F.explode(_words(F.col("address"))).alias("word"))
    filed = file_rules(spark.createDataFrame([r.row() for r in rules], RULE_SCHEMA), words)
    fits = words.join(filed, "word").where(F.expr("address RLIKE pattern"))
    best = F.when(F.col("by_host"), F.struct(F.length("rule").alias("n"), "verdict", "rule"))
    verdicts = fits.groupBy("url").agg(
        F.max(best).alias("_best"), F.array_sort(F.collect_set(F.when(~F.col("by_host"), F.col("rule")))).alias("_fit")
    )
    none = F.array().cast("array<string>")
    return pages.join(verdicts, "url", "left").select(
        *(pages[c] for c in pages.columns if c not in made),
        F.coalesce(host, F.lit("")).alias("host"),
        F.coalesce(F.regexp_extract(tail, r"\A([^?#]*)", 1), F.lit("")).alias("path"),
        F.col("_best.rule").alias("rule"),
        F.coalesce("_best.verdict", F.when(F.size("_fit") > 0, "block"), F.lit("allow")).alias("verdict"),
        F.coalesce("_fit", none).alias("patterns"),
    )


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the address of every page of a table folder."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(spark, pages, [*HOST_RULES, *COMMON_PATTERNS]).drop("url")
