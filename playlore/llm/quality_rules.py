"""Rule-based quality filtering with reusable rule results.

The texts are scanned once to produce a table of text metrics and one failure bit per rule. A policy
is a mask over those bits, so changing it, comparing versions or measuring a rule's impact needs
only that table.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlore.llm.documents import sanitize_text, with_struct_fields
from playlore.llm.measurements import compute_text_metrics


class Rule(NamedTuple):
    name: str
    fails_if: str  # SQL predicate over the text metrics


# A rule's index is its bit position in stored results. Append new rules; never change existing ones.
RULES = (
    Rule("too_short", "n_words < 50"),
    Rule("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule("repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    Rule("symbols", "100 * n_symbols > 10 * n_words"),
    Rule("word_length", "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words"),
    Rule("few_letters", "100 * n_letters < 50 * word_chars"),
    Rule("capitals", "100 * n_capitals > 50 * n_letters"),
    Rule("exclamations", "100 * n_exclamations > 25 * n_words"),
    Rule("undecodable", "100 * n_undecodable > word_chars"),
    Rule("digits", "100 * n_digits > 15 * word_chars"),
    Rule("few_sentences", "100 * n_sentence_lines < 12 * n_lines"),
    Rule("too_long", "n_words > 100000"),
)
RULE_BITS = {rule.name: 1 << position for position, rule in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """The rules that a document must pass, versioned so that filtering decisions are traceable."""

    version: str
    rules: tuple[str, ...]

    def __post_init__(self) -> None:
        if unknown := set(self.rules) - set(RULE_BITS):
            raise ValueError(f"unknown rules: {', '.join(sorted(unknown))}")

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in set(self.rules))

    def violations(self) -> Column:
        """Return ``failure_bits`` masked to the rules in this policy."""
        return F.col("failure_bits").bitwiseAND(self.mask)


LENIENT_POLICY = Policy("1", ("too_short", "repeated_phrases"))
STANDARD_POLICY = Policy(
    "2",
    (
        *LENIENT_POLICY.rules,
        "repeated_lines",
        "symbols",
        "word_length",
        "few_letters",
        "capitals",
        "exclamations",
        "undecodable",
    ),
)
STRICT_POLICY = Policy(
    "3", (*STANDARD_POLICY.rules, "digits", "few_sentences", "too_long")
)


def evaluate_quality_rules(docs: DataFrame) -> DataFrame:
    """Replace each row's text with its text metrics and ``failure_bits``.

    Null or blank text has all-zero metrics and fails ``too_short``. Rows are evaluated
    independently, so duplicate rows get identical results and the other columns may be null.
    """
    metrics = with_struct_fields(docs, compute_text_metrics(sanitize_text())).drop(
        "text"
    )
    return metrics.withColumn("failure_bits", _failure_bits())


def apply_policy(
    rule_results: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Add ``kept``, ``policy_version`` and ``violated`` (comma-separated rule names)."""
    violations = policy.violations()
    violated_rules = (
        F.when(violations.bitwiseAND(bit) != 0, name) for name, bit in RULE_BITS.items()
    )
    return rule_results.withColumns(
        {
            "kept": violations == 0,
            "policy_version": F.lit(policy.version),
            "violated": F.concat_ws(",", *violated_rules),
        }
    )


def filter_by_policy(docs: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Return the rows that satisfy a policy, unchanged, in one pass without a shuffle."""
    rule_results = evaluate_quality_rules(
        docs.select(F.struct("*").alias("row"), "text")
    )
    return apply_policy(rule_results, policy).where("kept").select("row.*")


def ablate_rules(
    rule_results: DataFrame, policy: Policy = STANDARD_POLICY, by: Sequence[str] = ()
) -> DataFrame:
    """Measure the impact of each ``rule`` on each group of documents.

    ``failed_docs`` counts the documents that fail the rule. ``decided_docs`` and ``decided_words``
    cover those that fail it and no other rule in the policy. They would be recovered by removing
    a rule that is ``in_policy``, or filtered out by adding one that is not. All totals are derived
    from a single aggregation by failure bitmask.
    """
    bitmask_counts = rule_results.groupBy(
        F.struct(*by, F.lit(0)).alias("group"), "failure_bits"
    ).agg(F.count("*").alias("docs"), F.sum("n_words").alias("words"))
    rule_bits = F.create_map(
        *(F.lit(item) for name_and_bit in RULE_BITS.items() for item in name_and_bit)
    )
    fails_rule = F.col("failure_bits").bitwiseAND(F.col("bit")) != 0
    is_only_failure = fails_rule & (
        policy.violations().bitwiseAND(F.bitwise_not("bit")) == 0
    )
    totals = {
        "failed_docs": F.when(fails_rule, F.col("docs")),
        "decided_docs": F.when(is_only_failure, F.col("docs")),
        "decided_words": F.when(is_only_failure, F.col("words")),
    }
    return (
        bitmask_counts.select("*", F.explode(rule_bits).alias("rule", "bit"))
        .groupBy(
            "group",
            "rule",
            (F.col("bit").bitwiseAND(policy.mask) != 0).alias("in_policy"),
        )
        .agg(*(F.sum(expr.otherwise(0)).alias(name) for name, expr in totals.items()))
        .select(
            *(F.col("group")[name].alias(name) for name in by),
            "rule",
            "in_policy",
            *totals,
        )
    )


def _failure_bits() -> Column:
    bits = (F.expr(rule.fails_if).cast("long") * RULE_BITS[rule.name] for rule in RULES)
    return reduce(lambda left, right: left.bitwiseOR(right), bits)
