"""Heuristic quality rules, with results stored in a ledger table of per-document failure bitmasks.

The texts are scanned once to build the ledger. Changing a policy or running a rule ablation then
needs only bitwise operations on that narrow table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.corpus import materialize, text_bytes
from tapehouse.llm.measurements import MEASUREMENTS, measure_texts
from tapehouse.llm.shards import map_shards, to_struct_array


@dataclass(frozen=True)
class QualityRule:
    """A SQL failure predicate over the measurements. Stored ledgers depend on ``bit``, so never reuse a bit."""

    bit: int
    name: str
    fails: str


RULES = (
    QualityRule(0, "too_few_words", "n_words < 10"),
    QualityRule(1, "repeated_passages", "100 * n_repeat_words > 20 * n_words"),
    QualityRule(2, "symbol_heavy", "100 * n_symbols > 25 * n_words"),
    QualityRule(3, "shouting", "100 * n_capitals > 60 * n_letters"),
    QualityRule(4, "few_lettered_words", "100 * n_lettered_words < 70 * n_words"),
    QualityRule(5, "repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    QualityRule(
        6, "odd_word_length", "word_chars < 3 * n_words OR word_chars > 12 * n_words"
    ),
    QualityRule(
        7, "one_word_dominates", "n_top_word > 5 AND 100 * n_top_word > 30 * n_words"
    ),
    QualityRule(8, "no_sentences", "100 * (n_stops + 1) < n_words"),
    QualityRule(9, "digit_heavy", "100 * n_digits > 25 * word_chars"),
)


def rule_bitmask(*names: str, rules: Sequence[QualityRule] = RULES) -> int:
    bit_by_name = {rule.name: rule.bit for rule in rules}
    return sum(1 << bit_by_name[name] for name in set(names))


@dataclass(frozen=True)
class QualityPolicy:
    """Keeps a document that fails no ``fatal`` rule and at most ``tolerance`` of the ``doubtful`` rules."""

    version: int
    fatal: int
    doubtful: int = 0
    tolerance: int = 0

    def keeps(self, failure_bits: Column) -> Column:
        n_soft_failures = F.bit_count(failure_bits.bitwiseAND(self.doubtful))
        return (failure_bits.bitwiseAND(self.fatal) == 0) & (
            n_soft_failures <= self.tolerance
        )


BASE_POLICY = QualityPolicy(1, fatal=rule_bitmask("too_few_words", "repeated_passages"))
PROSE_POLICY = QualityPolicy(
    2,
    fatal=BASE_POLICY.fatal
    | rule_bitmask("symbol_heavy", "shouting", "few_lettered_words"),
    doubtful=rule_bitmask(
        "repeated_lines",
        "odd_word_length",
        "one_word_dominates",
        "no_sentences",
        "digit_heavy",
    ),
    tolerance=1,
)


def build_ledger(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, path: str | None = None
) -> DataFrame:
    """Measure every text, evaluate every rule, and store ``doc_id``, the measurements and ``failure_bits``.

    The ledger is written to the new directory ``path`` if given, and otherwise materialized for the
    lifetime of the application. It has one row per input row, even for null or duplicate ids. Null or
    empty text has all-zero measurements and so fails ``too_few_words``.
    """
    if len({rule.bit for rule in rules if 0 <= rule.bit < 63}) < len(rules):
        raise ValueError("every rule needs a bit of its own, from 0 to 62")
    schema = ", ".join(f"{name} long" for name in MEASUREMENTS)
    counts = map_shards(
        lambda texts: to_struct_array(measure_texts(texts)), schema, text_bytes()
    )
    rule_bits = [
        F.when(F.expr(rule.fails), 1 << rule.bit).otherwise(0) for rule in rules
    ]
    failure_bits = reduce(
        lambda left, right: left.bitwiseOR(right), rule_bits, F.lit(0).cast("long")
    )
    measurements = docs.select("doc_id", counts.alias("counts")).select(
        "doc_id", "counts.*"
    )
    ledger = measurements.withColumn("failure_bits", failure_bits)
    if path is None:
        return materialize(ledger, "rule-ledger")
    ledger.write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def apply_policy(ledger: DataFrame, policy: QualityPolicy = PROSE_POLICY) -> DataFrame:
    """Add the ``kept`` flag and the ``policy_version`` that produced it."""
    return ledger.withColumns(
        {
            "kept": policy.keeps(F.col("failure_bits")),
            "policy_version": F.lit(policy.version),
        }
    )


def compute_ablations(
    ledger: DataFrame,
    policy: QualityPolicy = PROSE_POLICY,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """For each rule, count failing documents and the extra documents and words ``policy`` would keep without it.

    ``always_with`` and ``ever_with`` are bitmasks of the rules failed by all and by any of its failing
    documents, respectively. An empty ledger returns no rows.
    """
    pattern_counts = ledger.groupBy("failure_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rule_structs = [
        F.struct(F.lit(rule.name).alias("rule"), F.lit(1 << rule.bit).alias("mask"))
        for rule in rules
    ]
    bits = F.col("failure_bits")
    fails_rule = bits.bitwiseAND(F.col("mask")) != 0
    is_regained = ~policy.keeps(bits) & policy.keeps(
        bits.bitwiseAND(F.bitwise_not("mask"))
    )
    return (
        pattern_counts.select("*", F.inline(F.array(*rule_structs)))
        .groupBy("rule")
        .agg(
            F.sum(F.when(fails_rule, F.col("docs")).otherwise(0)).alias("n_failing"),
            F.sum(F.when(is_regained, F.col("docs")).otherwise(0)).alias(
                "docs_regained"
            ),
            F.sum(F.when(is_regained, F.col("words")).otherwise(0)).alias(
                "words_regained"
            ),
            F.bit_and(F.when(fails_rule, bits)).alias("always_with"),
            F.bit_or(F.when(fails_rule, bits)).alias("ever_with"),
        )
    )
