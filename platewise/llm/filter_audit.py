"""Audit what each filter removes under every filter order, using higher-order SQL functions.

The texts are scanned once, and each gets a bitmask of the filters it fails. Documents with the same mask have the same
outcome under any order, so each corpus group (``part``) reduces to one row of counts per mask. Each row is folded over
the array of all permutations, which is embedded in the query plan as a literal, to give one count-weighted struct per
order and step. These structs are then summed element-wise within each group.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import DataFrame

from platewise.functions.columns import literal, aliased_columns
from platewise.llm.expressions import CONTENT_HASH, TEXT, WORD, count_matches, matches
from platewise.scaling.checkpoints import Steps, stored_copy
from platewise.scaling.joins import skew_safe_join

# Capped because each group's counts are held in a single array of n! * n structs.
MAX_FILTERS = 7


@dataclass(frozen=True)
class Filter:
    """A single-letter id and a SQL predicate over ``text`` and its ``words`` array that is true for failing documents.

    Without a predicate it is the exact-duplicate filter: a document fails if one with a smaller id has the same text.
    """

    letter: str
    fails: str | None = None


DEFAULT_FILTERS = (
    Filter("A", "size(words) < 50"),
    Filter("B", "100L * size(array_distinct(words)) < 65L * size(words)"),
    Filter("C", f"100 * {count_matches('text', '[A-Z]')} > 5L * length(text)"),
    Filter("D", "text RLIKE '[#$%&*|]'"),
    Filter("E"),
)

# How one mask's counts (``cell``) contribute to each metric at a step. ``bit`` is the current filter's bit, and
# ``so_far.earlier`` is the bitmask of the filters already applied.
_REMOVED_AT_STEP = "(cell.mask & (so_far.earlier | bit)) = bit"
_STEP_COUNT_EXPRS = {
    "kept": "if((cell.mask & (so_far.earlier | bit)) = 0, cell.n_docs, 0)",
    "removed": f"if({_REMOVED_AT_STEP}, cell.n_docs, 0)",
    "redundant": "if((cell.mask & bit) > 0 AND (cell.mask & so_far.earlier) > 0, cell.n_docs, 0)",
    "unique_fails": "if(cell.mask = bit, cell.n_docs, 0)",
    "good_lost": f"if({_REMOVED_AT_STEP}, cell.n_good, 0)",
    "toxic_lost": f"if({_REMOVED_AT_STEP}, cell.n_toxic, 0)",
}


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    filters: Sequence[Filter] = DEFAULT_FILTERS,
    part: str = "source",
) -> DataFrame:
    """Return one row per corpus ``part``, ``filter_order`` and 1-based ``step``, with that step's ``filter``.

    Each row counts the documents ``kept`` after the step, those ``removed`` by it, the ``redundant`` ones that fail it
    but were removed earlier, and the ``unique_fails`` that fail only this filter. Of those removed, ``good_lost`` have
    ``quality`` 1 in ``labels`` and ``toxic_lost`` have ``toxic`` 1. ``shapley`` sums the filter's ``removed``
    over all orders; divide it by the number of orders to get the filter's Shapley value.

    ``part`` is the column or SQL expression to group by; nulls become the empty string. Duplicates are detected across
    groups, regardless of other filters. Null text is treated as empty, and a predicate that evaluates to null passes.
    Every row is counted: identical rows are not duplicates of each other, because neither has the smaller id, and a
    null id sorts last and has no label. If an id has several labels, each flag is set if any of them is 1. Empty input
    returns no rows. Other columns are ignored.
    """
    letters = [rule.letter for rule in filters]
    if (
        not 0 < len(letters) <= MAX_FILTERS
        or len(set(letters)) < len(letters)
        or set(map(len, letters)) != {1}
    ):
        raise ValueError(
            f"Needs 1 to {MAX_FILTERS} filters, each with a letter of its own."
        )
    return evaluate_filter_orders(
        count_by_failure_mask(docs, labels, filters, part), "".join(letters)
    )


def count_by_failure_mask(
    docs: DataFrame, labels: DataFrame, filters: Sequence[Filter], part: str = "source"
) -> DataFrame:
    """Count ``n_docs``, ``n_good`` and ``n_toxic`` per ``part`` and ``mask``, where bit i is set on failing filter i."""
    predicate_bits = [
        f"if({rule.fails}, {1 << i}, 0)" for i, rule in enumerate(filters) if rule.fails
    ]
    duplicate_bits = sum(1 << i for i, rule in enumerate(filters) if not rule.fails)
    texts = docs.selectExpr(
        "doc_id", f"coalesce(string({part}), '') AS part", f"{TEXT} AS text"
    )
    # A generator's output column is evaluated once, however many predicates reference it.
    doc_masks = texts.selectExpr(
        "*", f"explode(array({matches('text', WORD)})) AS words"
    ).selectExpr(
        "doc_id",
        "part",
        f"{CONTENT_HASH} AS address",
        f"{' | '.join(['0', *predicate_bits])} AS mask",
    )
    doc_labels = (
        labels.select("doc_id", "quality", "toxic")
        .where("doc_id IS NOT NULL")
        .groupBy("doc_id")
    )
    doc_labels = doc_labels.agg(
        *aliased_columns(is_good="any(quality = 1)", is_toxic="any(toxic = 1)")
    )

    with Steps(docs.sparkSession) as steps:
        doc_masks = steps.store(doc_masks)
        # Include doc_id in the join key to avoid skew: otherwise all duplicates of a text would go to one task.
        first_docs = doc_masks.groupBy("address").agg(
            *aliased_columns(doc_id="min(doc_id)", is_first="true")
        )
        labeled = skew_safe_join(
            skew_safe_join(doc_masks, first_docs, ["doc_id", "address"]),
            doc_labels,
            ["doc_id"],
        )
        final_masks = labeled.selectExpr(
            "part",
            f"mask | if(is_first, 0, {duplicate_bits}) AS mask",
            "is_good",
            "is_toxic",
        )
        counts = aliased_columns(
            n_docs="count(*)", n_good="count_if(is_good)", n_toxic="count_if(is_toxic)"
        )
        return stored_copy(final_masks.groupBy("part", "mask").agg(*counts))


def evaluate_filter_orders(mask_counts: DataFrame, letters: str) -> DataFrame:
    """Compute the ``audit_filters`` result from ``count_by_failure_mask`` output, where bit i is ``letters[i]``."""
    order_names = _sql_array(literal("".join(order)) for order in permutations(letters))
    order_bits = _sql_array(
        _sql_array(str(1 << i) for i in order)
        for order in permutations(range(len(letters)))
    )
    n_steps = len(letters)

    empty_steps = f"CAST(array() AS ARRAY<STRUCT<{', '.join(f'{name}: BIGINT' for name in _STEP_COUNT_EXPRS)}>>)"
    next_state = _sql_struct(
        earlier="so_far.earlier | bit",
        steps=f"concat(so_far.steps, array({_sql_struct(**_STEP_COUNT_EXPRS)}))",
    )
    per_order = f"aggregate(bits, {_sql_struct(earlier='0', steps=empty_steps)}, (so_far, bit) -> {next_state}).steps"
    per_mask = f"transform(cells, cell -> flatten(transform({order_bits}, bits -> {per_order})))"

    pairwise_sum = _sql_struct(
        **{name: f"coalesce(a.{name}, 0) + b.{name}" for name in _STEP_COUNT_EXPRS}
    )
    totals = f"aggregate({per_mask}, {empty_steps}, (total, own) -> zip_with(total, own, (a, b) -> {pairwise_sum}))"
    removed_by_filter = f"zip_with(flatten({order_bits}), tallies, (bit, tally) -> if(bit = shiftleft(1, i), tally.removed, 0))"
    shapley = f"transform(sequence(0, {n_steps - 1}), i -> aggregate({removed_by_filter}, 0L, (total, n) -> total + n))"

    return (
        mask_counts.groupBy("part")
        .agg(
            *aliased_columns(
                cells="collect_list(struct(mask, n_docs, n_good, n_toxic))"
            )
        )
        .selectExpr("part", f"explode(array({totals})) AS tallies")
        .selectExpr("part", "tallies", f"explode(array({shapley})) AS by_filter")
        .selectExpr("part", "by_filter", "posexplode(tallies) AS (place, tally)")
        .selectExpr(
            "*",
            f"{order_names}[int(place DIV {n_steps})] AS filter_order",
            f"place % {n_steps} + 1 AS step",
        )
        .selectExpr("*", "substr(filter_order, step, 1) AS letter")
        .selectExpr(
            *("part", "filter_order", "step", "tally.*"),
            *(
                f"element_at(by_filter, instr({literal(letters)}, letter)) AS shapley",
                "letter AS filter",
            ),
        )
    )


def _sql_array(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"


def _sql_struct(**fields: str) -> str:
    return f"named_struct({', '.join(f'{literal(name)}, {value}' for name, value in fields.items())})"
