"""Plot data for a menu's six dashboard charts: four bar charts, a pie chart and a scatter plot."""

from pyspark.sql import DataFrame

from platewise.functions.columns import aliased_columns
from platewise.functions.rounding import exact_mean
from platewise.operators.menu_figures import menu_averages, profit_share
from platewise.operators.rankings import METRICS, SORT_KEYS
from platewise.scaling.checkpoints import stored_copy
from platewise.scaling.ordered import RowNumberFn, apply_within_groups
from platewise.schema import DISH_KEY

CHARTS = (*METRICS, "profit_share", "cost_vs_co2e")


def build_chart_marks(analysis: DataFrame) -> DataFrame:
    """Return ``x`` and ``y`` for each menu, ``chart`` and mark (bar, slice or point), numbered in drawing order.

    Mark 0 of the scatter plot is the crosshair at the menu's mean cost and footprint.
    """
    dishes = stored_copy(
        analysis.selectExpr(*DISH_KEY, "dish_name", "total_cost", *METRICS)
    )

    pie_and_scatter_marks = profit_share(
        dishes, keep=["place", "total_cost", "co2e_kg"]
    ).selectExpr(
        "menu_id",
        "place AS mark_no",
        "dish_name",
        "stack(2, 'profit_share', share_pct, NULL, 'cost_vs_co2e', total_cost, co2e_kg) AS (chart, x, y)",
    )
    crosshairs = menu_averages(dishes).selectExpr(
        "menu_id",
        "'cost_vs_co2e' AS chart",
        "0L AS mark_no",
        "NULL AS dish_name",
        "avg_cost AS x",
        "avg_co2e AS y",
    )
    return (
        apply_within_groups(dishes, ["menu_id"], _build_bar_marks)
        .unionByName(pie_and_scatter_marks)
        .unionByName(crosshairs)
    )


def _build_bar_marks(dishes: DataFrame, number: RowNumberFn) -> DataFrame:
    """Build one bar per metric and dish name, ordered by its minimum sort key to avoid ranking individual dishes."""
    bar_structs = ", ".join(
        f"""struct('{metric}' AS chart, {exact_mean(metric)} AS x,
            min(struct({key} IS NULL AS blank, {key} AS sort_key, row_no)) AS first_dish)"""
        for metric, key in SORT_KEYS.items()
    )
    bars_by_name = (
        dishes.where("dish_name IS NOT NULL")
        .groupBy("menu_id", "dish_name")
        .agg(*aliased_columns(bars=f"array({bar_structs})"))
    )
    marks = bars_by_name.selectExpr("menu_id", "dish_name", "inline(bars)").selectExpr(
        "menu_id", "chart", "dish_name", "x", "first_dish.sort_key", "first_dish.row_no"
    )
    return number(
        marks, ["menu_id", "chart"], ["sort_key", "row_no"], "mark_no"
    ).selectExpr("menu_id", "chart", "mark_no", "dish_name", "x", "double(NULL) AS y")
