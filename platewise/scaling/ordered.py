"""Skew-safe window functions for groups that may be too large for one task.

A standard window sorts each group in a single task. This module counts the rows per group first and uses a
standard window for regular groups. Hot groups are range-partitioned into consecutive slices; the window is
evaluated per slice, and the result is merged with a one-row summary of the other slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, broadcast, desc, desc_nulls_last

from platewise.functions.columns import aliased_columns, quoted
from platewise.scaling.checkpoints import checkpoint, checkpoint_if_needed, stored_copy
from platewise.scaling.joins import skew_safe_join
from platewise.scaling.sizes import get_shuffle_partitions, spread

# Row count above which a group is treated as hot. The session config overrides the default.
HOT_GROUP_SETTING = "spark.platewise.hotGroupRows"
HOT_GROUP_ROWS = 50_000

RowNumberFn = Callable[[DataFrame, Sequence[str], Sequence[str], str], DataFrame]

_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_FULL_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class SliceableWindowFunction:
    """A window function that can be computed slice by slice.

    ``function`` is applied twice: to ``value`` over ``frame`` within a slice, and to each slice's
    ``summary`` over ``slice_frame`` across slices. ``merge`` combines the two results, in that order.
    """

    function: str
    value: str
    frame: str
    summary: str
    slice_frame: str
    merge: str


def running_sum(value: str) -> SliceableWindowFunction:
    """Return the cumulative sum of a non-null expression, including the current row."""
    return SliceableWindowFunction(
        "sum({})",
        value,
        _CUMULATIVE_FRAME,
        f"sum({value})",
        _PRECEDING_FRAME,
        "{0} + coalesce({1}, 0)",
    )


def row_number() -> SliceableWindowFunction:
    """Return the 1-based row number within the group as a BIGINT."""
    return running_sum("1L")


def group_sum(value: str) -> SliceableWindowFunction:
    """Return the sum over the entire group."""
    return SliceableWindowFunction(
        "sum({})", value, _FULL_FRAME, f"sum({value})", _FULL_FRAME, "{1}"
    )


def running_min(value: str) -> SliceableWindowFunction:
    """Return the minimum non-null value up to and including the current row."""
    return SliceableWindowFunction(
        "min({})",
        value,
        _CUMULATIVE_FRAME,
        f"min({value})",
        _PRECEDING_FRAME,
        "least({0}, {1})",
    )


def preceding_max(value: str) -> SliceableWindowFunction:
    """Return the maximum non-null value before the current row."""
    return SliceableWindowFunction(
        "max({})",
        value,
        _PRECEDING_FRAME,
        f"max({value})",
        _PRECEDING_FRAME,
        "greatest({0}, {1})",
    )


def last_non_null(value: str) -> SliceableWindowFunction:
    """Return the last non-null value up to and including the current row (forward fill)."""
    summary = f"max_by({value}, _place) FILTER (WHERE {value} IS NOT NULL)"
    return SliceableWindowFunction(
        "last({}, true)",
        value,
        _CUMULATIVE_FRAME,
        summary,
        _PRECEDING_FRAME,
        "coalesce({0}, {1})",
    )


def lag(value: str) -> SliceableWindowFunction:
    """Return the previous row's value, or null on the first row. ``value`` must be non-null."""
    return SliceableWindowFunction(
        "lag({})", value, "", f"max_by({value}, _place)", "", "coalesce({0}, {1})"
    )


def lead(value: str) -> SliceableWindowFunction:
    """Return the next row's value, or null on the last row. ``value`` must be non-null."""
    return SliceableWindowFunction(
        "lead({})", value, "", f"min_by({value}, _place)", "", "coalesce({0}, {1})"
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped and ordered once for reuse across window operations. Created by ``build_ordered_groups``."""

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    sliced: DataFrame | None = None
    n_slices: int = 0

    def add(self, **columns: SliceableWindowFunction) -> "OrderedGroups":
        """Append window columns. Later calls may reference columns added by earlier ones."""
        order_by = ", ".join(f"{term} NULLS LAST" for term in self.order)
        window = f"PARTITION BY {', '.join(self.keys)} ORDER BY {order_by}"
        unsliced = self.ordinary.selectExpr(
            "*",
            *(
                f"{_window_sql(spec.function, spec.value, window, spec.frame)} AS {name}"
                for name, spec in columns.items()
            ),
        )
        sliced = (
            None
            if self.sliced is None
            else _add_sliced_window_columns(
                self.sliced, self.n_slices, self.keys, columns
            )
        )
        return replace(self, ordinary=unsliced, sliced=sliced)

    def where(self, condition: str) -> "OrderedGroups":
        """Filter rows by ``condition``. Subsequent window operations see only the matching rows."""
        sliced = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, ordinary=self.ordinary.where(condition), sliced=sliced)

    def rows(self) -> DataFrame:
        """Return all rows as one DataFrame, including the added window columns."""
        if self.sliced is None:
            return self.ordinary
        return self.ordinary.unionByName(self.sliced.drop("_slice", "_place"))


def build_ordered_groups(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> OrderedGroups:
    """Group rows by ``keys`` and order each group, range-partitioning hot groups into slices.

    ``order`` lists column names, each optionally followed by `` DESC``. Nulls sort last.
    Select only the required columns first, since input that is not yet materialized is checkpointed.
    """
    rows = checkpoint_if_needed(rows)
    hot_keys, n_slices = _find_hot_groups(rows, keys)
    if hot_keys is None:
        return OrderedGroups(keys, order, rows)

    sort_cols = [*keys, *map(_parse_sort_term, order)]
    sliced = (
        skew_safe_join(rows, hot_keys, keys, "semi")
        .repartitionByRange(n_slices, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _place",
        )
    )
    # Range boundaries are sampled, so checkpoint the slices to keep them consistent across both reads.
    return OrderedGroups(
        keys,
        order,
        skew_safe_join(rows, hot_keys, keys, "anti"),
        checkpoint(sliced),
        n_slices,
    )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "position"
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return build_ordered_groups(rows, keys, order).add(**{name: row_number()}).rows()


def apply_within_groups(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, RowNumberFn], DataFrame],
) -> DataFrame:
    """Apply a ``transform`` whose windows and aggregates never span groups, shuffling regular groups only once.

    Regular groups are repartitioned by ``keys`` up front, so later steps need no shuffle. Hot groups are
    transformed separately, with each step partitioning them by its own finer-grained keys. ``transform``
    receives the DataFrame and the appropriate variant of ``with_row_number``.
    """
    rows = checkpoint_if_needed(rows)
    hot_keys, _ = _find_hot_groups(rows, keys)
    regular_rows = (
        rows if hot_keys is None else skew_safe_join(rows, hot_keys, keys, "anti")
    )
    result = transform(spread(regular_rows, *keys), _with_row_number_unsliced)
    return (
        result
        if hot_keys is None
        else result.unionByName(
            transform(
                skew_safe_join(rows, hot_keys, keys, "semi"), _with_row_number_sliced
            )
        )
    )


def _with_row_number_unsliced(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    return OrderedGroups(keys, order, rows).add(**{name: row_number()}).rows()


def _with_row_number_sliced(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    return with_row_number(stored_copy(rows), keys, order, name)


def _find_hot_groups(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame | None, int]:
    """Return the hot keys and the number of slices for their rows, or ``(None, 0)`` if there are none."""
    spark = rows.sparkSession
    threshold = int(spark.conf.get(HOT_GROUP_SETTING, str(HOT_GROUP_ROWS)))
    n_partitions = get_shuffle_partitions(spark)

    # Any group outside the `n_partitions` largest has no more rows than an average partition.
    group_sizes = rows.groupBy(*keys).agg(*aliased_columns(_size="count(*)"))
    hot_groups = (
        group_sizes.where(f"_size > {threshold}")
        .orderBy(desc("_size"))
        .limit(n_partitions)
    )
    n_hot_rows = sum(group["_size"] for group in hot_groups.select("_size").collect())
    if n_hot_rows == 0:
        return None, 0
    return broadcast(checkpoint(hot_groups)), min(
        n_partitions, 4 * n_hot_rows // threshold
    )


def _parse_sort_term(term: str) -> Column:
    name = term.removesuffix(" DESC")
    return asc_nulls_last(name) if name == term else desc_nulls_last(name)


def _window_sql(function: str, value: str, window: str, frame: str) -> str:
    return f"{function.format(value)} OVER ({window} {frame})"


def _add_sliced_window_columns(
    sliced: DataFrame,
    n_slices: int,
    keys: Sequence[str],
    columns: dict[str, SliceableWindowFunction],
) -> DataFrame:
    cross_slice_window = f"PARTITION BY {', '.join(keys)} ORDER BY _slice"
    local_window = f"PARTITION BY {', '.join(keys)}, _slice ORDER BY _place"
    summary_exprs = {}
    carry_exprs = []
    result_exprs = []
    for name, spec in columns.items():
        summary_exprs[f"_own_{name}"] = spec.summary
        carry_exprs.append(
            f"{_window_sql(spec.function, f'_own_{name}', cross_slice_window, spec.slice_frame)} AS _others_{name}"
        )
        local_expr = _window_sql(spec.function, spec.value, local_window, spec.frame)
        result_exprs.append(
            f"{spec.merge.format(local_expr, f'_others_{name}')} AS {name}"
        )

    # One row per hot group plus one per range boundary: at most twice the number of shuffle partitions.
    carry_values = (
        sliced.groupBy(*keys, "_slice")
        .agg(*aliased_columns(**summary_exprs))
        .selectExpr(*keys, "_slice", *carry_exprs)
    )
    # Use one partition per slice. The window's own shuffle would hash several slices to the same partition.
    repartitioned = sliced.repartitionById(n_slices, "_slice")
    return skew_safe_join(
        repartitioned, broadcast(carry_values), [*keys, "_slice"]
    ).selectExpr(*map(quoted, sliced.columns), *result_exprs)
