"""Dish rankings within each menu, and the bar chart aggregates derived from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from platewise.functions.columns import aliased_columns
from platewise.functions.rounding import exact_mean
from platewise.scaling.checkpoints import stored_copy
from platewise.scaling.ordered import RowNumberFn, with_row_number, apply_within_groups
from platewise.schema import DISH_KEY

# Ascending sort key for each metric. Profit ranks lowest first; the other metrics rank highest first.
# A break-even dish with emissions has an undefined ratio, but ranks as worse than any dish that has one.
SORT_KEYS = {
    "margin_pct": "-margin_pct",
    "co2e_kg": "-co2e_kg",
    "profit": "profit",
    "co2e_per_profit": "if(profit = 0 AND co2e_kg > 0, double('-Infinity'), -co2e_per_profit)",
}
METRICS = tuple(SORT_KEYS)


def rank_by(analysis: DataFrame, metric: str) -> DataFrame:
    """Return each dish's name, metric and ``position`` in its menu. Nulls sort last; ``row_no`` breaks ties."""
    dishes = analysis.selectExpr(
        *DISH_KEY, "dish_name", metric, f"{SORT_KEYS[metric]} AS sort_key"
    )
    return with_row_number(dishes, ["menu_id"], ["sort_key", "row_no"]).drop("sort_key")


def rank_by_margin(analysis: DataFrame) -> DataFrame:
    """Rank dishes by margin, highest first."""
    return rank_by(analysis, "margin_pct")


def rank_by_co2e(analysis: DataFrame) -> DataFrame:
    """Rank dishes by carbon footprint, highest first."""
    return rank_by(analysis, "co2e_kg")


def rank_by_profit(analysis: DataFrame) -> DataFrame:
    """Rank dishes by profit, from largest loss to largest profit."""
    return rank_by(analysis, "profit")


def rank_by_co2e_per_profit(analysis: DataFrame) -> DataFrame:
    """Rank dishes by emissions per euro of profit, highest first."""
    return rank_by(analysis, "co2e_per_profit")


def unpivot_metrics(analysis: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Unpivot to one row per dish and ``metric``, with the dish name, ``value`` and ``sort_key``."""
    stack_args = ", ".join(
        f"'{metric}', {metric}, {SORT_KEYS[metric]}" for metric in metrics
    )
    return analysis.selectExpr(
        *DISH_KEY,
        "dish_name",
        f"stack({len(metrics)}, {stack_args}) AS (metric, value, sort_key)",
    )


def mean_by_dish_name(
    analysis: DataFrame, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Return the ``mean``, non-null count ``n`` and minimum ``position`` per menu, metric and dish name."""

    def aggregate_by_name(dishes: DataFrame, add_row_number: RowNumberFn) -> DataFrame:
        ranked = add_row_number(
            unpivot_metrics(dishes, metrics),
            ["menu_id", "metric"],
            ["sort_key", "row_no"],
            "position",
        )
        grouped = ranked.where("dish_name IS NOT NULL").groupBy(
            "menu_id", "metric", "dish_name"
        )
        return grouped.agg(
            *aliased_columns(
                n="count(value)", mean=exact_mean("value"), position="min(position)"
            )
        )

    return apply_within_groups(
        stored_copy(analysis.selectExpr(*DISH_KEY, "dish_name", *METRICS)),
        ["menu_id"],
        aggregate_by_name,
    )
