"""Exact order statistics for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from platewise.functions.columns import aliased_columns
from platewise.scaling.ordered import group_sum, build_ordered_groups, running_sum

# Matches the one row of a distribution that contains the median (the lower middle value for an even count).
CONTAINS_MEDIAN_SQL = "(n_total + 1) div 2 BETWEEN n_below + 1 AND n_below + n_equal"


def compute_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str = "1L"
) -> DataFrame:
    """Return one row per group and distinct non-null value, with ``n_equal``, ``n_below`` and ``n_total``.

    Counts are pre-aggregated before the shuffle, so only distinct values are sorted. ``weight`` is a
    SQL expression for the number of observations each row represents.
    """
    counts = (
        df.where(f"{value_col} IS NOT NULL")
        .groupBy(*keys, value_col)
        .agg(*aliased_columns(n_equal=f"sum({weight})"))
    )
    groups = build_ordered_groups(counts, keys, [value_col]).add(
        n_through=running_sum("n_equal"), n_total=group_sum("n_equal")
    )
    return groups.rows().selectExpr(
        *keys, value_col, "n_equal", "n_through - n_equal AS n_below", "n_total"
    )


def compute_lower_median(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str = "1L"
) -> DataFrame:
    """Return each group's lower ``median`` and non-null count ``n_total``. All-null groups are omitted."""
    return (
        compute_distribution(df, keys, value_col, weight)
        .where(CONTAINS_MEDIAN_SQL)
        .selectExpr(*keys, f"{value_col} AS median", "n_total")
    )
