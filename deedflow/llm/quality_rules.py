"""Quality rules kept as a ledger of measurements and failure bits.

Every rule is evaluated once per document; its bit is set when the document
fails it.  Policies are versioned lists of rules, so changing a policy, or
asking what a rule removes by itself, only combines stored bits and never
reads the texts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .expressions import SPACE, WORD, let, positions, words

# Rule name to failing condition over the measurements; a rule's bit is its place in this list.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "2 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "short_or_long_words": "word_chars < 2 * n_words or word_chars > 20 * n_words",
}
POLICIES = {
    "base": ["few_words", "repeated_words"],
    "2026-1": ["few_words", "repeated_words", "symbols", "repeated_lines", "short_or_long_words"],
}


def repeated_words(tokens: Column) -> Column:
    """Words inside three-word windows that a text holds twice or more, the first included.

    Windows are compared by a 64-bit hash within one text, after sorting them.
    """
    windows = F.transform(positions(0, F.size(tokens) - 3), lambda i: F.struct(
        F.xxhash64(F.get(tokens, i), F.get(tokens, i + 1), F.get(tokens, i + 2)).alias("h"), i.alias("at")))
    repeated = let(F.sort_array(windows), lambda s: F.filter(s, lambda x, i: F.coalesce(
        F.get(s, i + 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False))))
    starts = F.sort_array(F.transform(repeated, lambda x: x["at"]))
    covered = let(starts, lambda s: F.transform(s, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(s, i + 1) - at, F.lit(3)))))
    return F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n)


def rule_ledger(docs: DataFrame) -> DataFrame:
    """One row per document: its measurements and the bits of the rules it fails.

    A null or empty text has no words and no lines.  Repeated rows are measured
    alike; columns other than ``doc_id`` and ``text`` are not read.
    """
    text = F.coalesce("text", F.lit(""))
    read = docs.select(
        "doc_id",
        words(F.col("text")).alias("tokens"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        F.length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
    )
    measured = read.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("tokens")).alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
    )
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed_rules", failed)


def policy_mask(policy: str) -> int:
    """Bits of a policy's rules."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def fails(policy: str, failed_rules: str | Column = "failed_rules") -> Column:
    """Whether a ledger row fails any rule of a policy."""
    bits = F.col(failed_rules) if isinstance(failed_rules, str) else failed_rules
    return bits.bitwiseAND(F.lit(policy_mask(policy))) != 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents failing it, and those the policy would keep without it."""
    per_pattern = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy))).alias("bits")).count()
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(1 << list(RULES).index(rule)).alias("bit"))
                      for rule in POLICIES[policy]])
    return per_pattern.select("bits", "count", F.explode(rules).alias("r")).groupBy(F.col("r.rule").alias("rule")).agg(
        F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count"))), F.lit(0)).alias("failed"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count"))), F.lit(0)).alias("failed_only_this"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents measured and judged by the base rules and the current policy."""
    return rule_ledger(read_table(spark, data_dir, "documents")).withColumns({
        "base_failed": fails("base"), "kept": ~(fails("base") | fails("2026-1"))})
