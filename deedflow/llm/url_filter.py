"""Allow and block rules over URLs, found by hash prefix.

A rule names a host and a path prefix; it covers the host, its subdomains and
every path below the prefix.  Each URL is expanded into the expressions a
matching rule could have (host suffix plus path folder), which meet the rules
in an equi-join on the first hex digits of a SHA-256 digest.  A match is then
confirmed on the full digest of the whole rule, and the longest rule decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .expressions import LOWER, UPPER

# (verdict, host and path prefix)
RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]
PREFIX_DIGITS = 8


def url_host(url: str | Column) -> Column:
    """Host after the first ``://``, ASCII letters lower-cased; empty without one."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: str | Column) -> Column:
    """Path after the host, up to ``?`` or ``#``; empty without one."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: str | Column) -> Column:
    url = F.col(url) if isinstance(url, str) else url
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    return F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")


def _folder(path: Column) -> Column:
    """A path up to and including its last slash."""
    return F.regexp_extract(path, r"^(?:.*/)?", 0)


def _up_to(text: str, mark: str, count: Column) -> Column:
    return F.call_function("substring_index", F.col(text), F.lit(mark), count)


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """(verdict, rule, host, path) with the lookup prefix and full digest of each distinct rule."""
    table = spark.createDataFrame([tuple(r) for r in rules], "rule_verdict string, rule string").distinct()
    at = F.instr("rule", "/")
    host = F.when(at > 0, F.substring_index("rule", "/", 1)).otherwise(F.col("rule"))
    table = table.withColumn("rule_host", F.translate(host, UPPER, LOWER)).withColumn(
        "rule_path", F.when(at > 0, F.col("rule").substr(at, F.length("rule"))).otherwise(""))
    return table.withColumn("digest", F.sha2(F.concat("rule_host", "rule_path"), 256)).withColumn(
        "lookup", F.left(F.sha2(F.concat("rule_host", _folder(F.col("rule_path"))), 256), F.lit(PREFIX_DIGITS)))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """One row per page: page_id, host, path, the deciding rule (or null) and the verdict.

    The longest matching rule wins; between rules of equal length the one with
    the longer host, then ``block``.  A null URL, or one without ``://``, has
    an empty host and path and matches no rule.  Repeated pages each get their
    row; other columns are not read.
    """
    pages = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
    # No rule has more labels or folders than these, so longer expressions cannot match.
    most = rules.agg(F.max(F.size(F.split("rule_host", r"\."))), F.max(F.length("rule_path") - F.length(
        F.replace("rule_path", F.lit("/"))))).first()
    labels, slashes = (most[0] or 1), (most[1] or 0)
    hosts = F.transform(F.sequence(F.lit(1), F.lit(labels)), lambda i: _up_to("host", ".", -i))
    slash_count = F.length("path") - F.length(F.replace("path", F.lit("/")))
    folders = F.transform(
        F.sequence(F.lit(0), F.least(slash_count, F.lit(slashes))),
        lambda i: F.when(i == 0, "").otherwise(F.concat(_up_to("path", "/", i), F.lit("/"))),
    )
    urls = pages.where(F.col("host") != "").select("host", "path").distinct()
    asked = urls.select("host", "path", F.explode(F.array_distinct(hosts)).alias("suffix"), folders.alias("folders")).select(
        "host", "path", "suffix", F.explode("folders").alias("folder")
    ).withColumn("lookup", F.left(F.sha2(F.concat("suffix", "folder"), 256), F.lit(PREFIX_DIGITS)))
    whole = F.sha2(F.concat("suffix", F.left("path", F.length("rule_path"))), 256)
    found = asked.join(rules, "lookup").where(whole == F.col("digest"))
    best = found.groupBy("host", "path").agg(F.max(F.struct(
        F.length("rule").alias("length"), F.length("rule_host").alias("host_length"), F.col("rule_verdict"), F.col("rule"))).alias("best"))
    return pages.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict"),
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every captured page's URL judged by the crawl's rules."""
    return judge_urls(read_table(spark, data_dir, "pages"), rule_table(spark, RULES))
