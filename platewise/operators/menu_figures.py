"""Menu-level aggregates and per-dish comparisons against them.

Menu totals use partial aggregation or sliced windows, so no single task has to hold all rows of a very large menu.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from platewise.functions.columns import aliased_columns
from platewise.functions.metrics import DEFAULT_LIMITS, Limits
from platewise.functions.rounding import (
    exact_mean,
    to_hundredths,
    mean_of_hundredths,
    round_exact,
)
from platewise.scaling.checkpoints import checkpoint_if_needed
from platewise.scaling.joins import skew_safe_join
from platewise.scaling.ordered import group_sum, build_ordered_groups, row_number
from platewise.schema import DISH_KEY

# Mean cost and mean footprint, derived from the additive totals.
AVERAGE_EXPRS = [
    f"{mean_of_hundredths('cost_cents', 'n_dishes')} AS avg_cost",
    f"{mean_of_hundredths('co2e_hundredths', 'n_dishes')} AS avg_co2e",
]


def build_additive_aggregates(limits: Limits = DEFAULT_LIMITS) -> dict[str, str]:
    """Return SQL aggregates over analyzed dishes. All are integers, so they sum exactly across groups."""
    return {
        "n_dishes": "count(*)",
        "n_low": f"count_if({limits.low()})",
        "n_high": f"count_if({limits.high()})",
        "cost_cents": f"sum({to_hundredths('total_cost')})",
        "co2e_hundredths": f"sum({to_hundredths('co2e_kg')})",
    }


def aggregate_menu_totals(
    analysis: DataFrame, limits: Limits = DEFAULT_LIMITS, **extra_aggs: str
) -> DataFrame:
    """Compute the additive totals and any ``extra_aggs`` for each menu."""
    return analysis.groupBy("menu_id").agg(
        *aliased_columns(**build_additive_aggregates(limits), **extra_aggs)
    )


def menu_averages(analysis: DataFrame) -> DataFrame:
    """Compute each menu's dish count, mean cost and mean footprint."""
    return analysis.groupBy("menu_id").agg(
        *aliased_columns(
            n_dishes="count(*)",
            avg_cost=exact_mean("total_cost"),
            avg_co2e=exact_mean("co2e_kg"),
        )
    )


def profit_share(analysis: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Compute each dish's signed share of its menu's profit, as a percentage and a formatted label.

    ``keep`` lists extra output columns: any column of ``analysis``, or ``place``, the 1-based row number within the menu.
    """
    columns = [*DISH_KEY, "dish_name", "profit", *keep]
    menu_groups = build_ordered_groups(
        analysis.select(*(name for name in columns if name != "place")),
        ["menu_id"],
        ["row_no"],
    )
    dishes = menu_groups.add(
        place=row_number(), menu_cents=group_sum(to_hundredths("profit"))
    ).rows()
    return dishes.selectExpr(
        *columns,
        f"try_divide({to_hundredths('profit')}, menu_cents) * 100D + 0D AS share_pct",
        f"concat(format_number({round_exact('share_pct', 1)}, '0.0'), '%') AS share_label",
    )


def impact_quadrants(analysis: DataFrame) -> DataFrame:
    """Flag whether each dish is above its menu's mean cost, mean footprint, or both."""
    dishes = checkpoint_if_needed(
        analysis.selectExpr(*DISH_KEY, "dish_name", "total_cost", "co2e_kg")
    )
    menu_aggs = {
        name: build_additive_aggregates()[name]
        for name in ("n_dishes", "cost_cents", "co2e_hundredths")
    }
    return skew_safe_join(
        dishes,
        dishes.groupBy("menu_id").agg(*aliased_columns(**menu_aggs)),
        ["menu_id"],
    ).selectExpr(
        *dishes.columns,
        *AVERAGE_EXPRS,
        f"{to_hundredths('total_cost')} > cost_cents / n_dishes AS high_cost",
        f"{to_hundredths('co2e_kg')} > co2e_hundredths / n_dishes AS high_carbon",
        "high_cost AND high_carbon AS high_impact",
    )
