"""Heuristic quality rules, with failures recorded as a bitmask in a ledger table.

The text is read once. Each rule is evaluated on the same measurements and sets one bit of ``failed_bits``.
Once the ledger is persisted, a policy is just a bitmask: applying another policy version or running a rule
ablation reads two narrow columns and never rescans the text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from platewise.functions.columns import literal, aliased_columns
from platewise.llm.measurements import with_measurements


@dataclass(frozen=True)
class Rule:
    """A SQL failure predicate on the text measurements. Never reuse a ``bit``: persisted ledgers depend on it."""

    bit: int
    name: str
    fails: str

    @property
    def mask(self) -> int:
        """The bitmask for this rule."""
        return 1 << self.bit


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules. A document is kept only if it passes all of them."""

    version: str
    rules: tuple[Rule, ...]

    @property
    def mask(self) -> int:
        """The combined bitmask of the policy's rules."""
        return sum({rule.mask for rule in self.rules})

    @property
    def keeps(self) -> str:
        """A SQL predicate that is true for ledger rows that pass the policy."""
        return f"(failed_bits & {self.mask}L) = 0"


# Based on the heuristics in Rae et al., "Scaling Language Models" (2021), appendix A.
RULES = (
    Rule(0, "too_few_words", "n_words < 20"),
    Rule(1, "repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    Rule(
        2,
        "repeated_lines",
        "100 * n_dup_lines > 50 * n_lines AND 100 * n_repeat_words > 20 * n_words",
    ),
    Rule(3, "many_symbols", "100 * n_symbols > 25 * n_words"),
    Rule(4, "few_letters", "100 * n_non_letters > 50 * word_chars"),
    Rule(5, "mostly_capitals", "100 * n_capitals > 50 * (word_chars - n_non_letters)"),
    Rule(6, "many_exclamations", "100 * n_exclamations > 25 * n_words"),
    Rule(7, "short_words", "word_chars < 2 * n_words"),
    Rule(8, "long_words", "word_chars > 12 * n_words"),
    Rule(9, "mostly_bullets", "100 * n_bullet_lines > 90 * n_lines"),
    Rule(10, "many_ellipses", "100 * n_ellipsis_lines > 30 * n_lines"),
    Rule(11, "under_fifty_words", "n_words < 50"),
)

MINIMAL_POLICY = Policy("minimal-1", RULES[:2])
STANDARD_POLICY = Policy("standard-1", RULES[:11])
STRICT_POLICY = Policy("strict-1", RULES)
POLICIES = (MINIMAL_POLICY, STANDARD_POLICY, STRICT_POLICY)


def rule_ledger(docs_df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add the ``text`` measurements and bitmasks of failed (``failed_bits``) and evaluated (``checked_bits``) rules.

    Rows are evaluated independently, so duplicates are preserved and empty input gives empty output. Null or empty
    text has zero words and fails only the word count rules. A predicate that evaluates to null counts as a pass.
    Input columns are preserved unless an output column has the same name.
    """
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not all(0 <= bit < 63 for bit in bits):
        raise ValueError("Each rule needs a bit of its own, from 0 to 62.")
    failed_bits_expr = " | ".join(
        ["0L", *(f"if({rule.fails}, {rule.mask}L, 0L)" for rule in rules)]
    )
    measurements_df = with_measurements(docs_df.drop("failed_bits", "checked_bits"))
    return measurements_df.selectExpr(
        "*",
        f"{failed_bits_expr} AS failed_bits",
        f"{sum(rule.mask for rule in rules)}L AS checked_bits",
    )


def apply_policy(ledger_df: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add the ``policy`` version and a ``kept`` flag. The query fails if the ledger lacks any of the policy's rules."""
    return ledger_df.drop("policy", "kept").selectExpr(
        "*",
        f"{literal(policy.version)} AS policy",
        f"{_guard_rules_checked(policy, policy.keeps)} AS kept",
    )


def compute_ablations(
    ledger_df: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Return ablation metrics with one row per ``policy`` and ``rule``, or no rows if the ledger is empty.

    ``n_failed`` counts the rows that fail the rule, and ``n_kept`` the rows that pass the policy. Removing the rule
    would keep another ``n_regained`` rows containing ``words_regained`` words. ``implied_bits`` marks the policy's
    other rules that fail whenever this one does, making it redundant; it is null if the rule never fails.
    """
    agg_exprs = aliased_columns(n_rows="count(*)", n_words="sum(n_words)")
    bitmask_counts_df = ledger_df.groupBy("failed_bits", "checked_bits").agg(*agg_exprs)
    policy_rule_structs = ", ".join(
        f"({literal(policy.version)}, {_guard_rules_checked(policy, f'{policy.mask}L')}, {literal(rule.name)}, {rule.mask}L)"
        for policy in policies
        for rule in policy.rules
    )
    fails_rule = "(failed_bits & rule_mask) <> 0"
    fails_only_rule = "(failed_bits & policy_mask) = rule_mask"
    return (
        bitmask_counts_df.selectExpr(
            "*",
            f"inline(array({policy_rule_structs})) AS (policy, policy_mask, rule, rule_mask)",
        )
        .groupBy("policy", "rule")
        .agg(
            *aliased_columns(
                n_kept="sum(if((failed_bits & policy_mask) = 0, n_rows, 0))",
                n_failed=f"sum(if({fails_rule}, n_rows, 0))",
                n_regained=f"sum(if({fails_only_rule}, n_rows, 0))",
                words_regained=f"sum(if({fails_only_rule}, n_words, 0))",
                implied_bits=f"bit_and(failed_bits & policy_mask & ~rule_mask) FILTER (WHERE {fails_rule})",
            )
        )
    )


def _guard_rules_checked(policy: Policy, value_expr: str) -> str:
    error_message = literal(f"The ledger lacks rules of policy {policy.version}.")
    return f"if((checked_bits & {policy.mask}L) = {policy.mask}L, {value_expr}, raise_error({error_message}))"
