"""Approximate aggregations over all menus using fixed-size, mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from platewise.functions.calendar import format_month
from platewise.functions.columns import double, aliased_columns
from platewise.functions.metrics import DEFAULT_LIMITS, Limits
from platewise.functions.text import normalize_text
from platewise.operators.analysis import explode_dish_warnings
from platewise.operators.recipes import explode_raw_lines
from platewise.scaling.joins import skew_safe_join

_METRIC_COLUMNS = ["total_cost", "margin_pct", "profit", "co2e_kg"]

# Sketches are pre-merged in this many buckets so that no single task has to merge one from every other task.
_MERGE_BUCKETS = 64


def approx_metric_quantiles(
    analysis: DataFrame,
    menus: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    accuracy: int = 500,
) -> DataFrame:
    """Estimate percentiles of cost, margin, profit and footprint per upload month and overall (period ``all``).

    Each estimate is an observed value with a relative rank error of at most ``1 / accuracy``.
    """
    months = menus.selectExpr("menu_id", f"{format_month('uploaded_at')} AS month")
    period_metrics = skew_safe_join(analysis, months, ["menu_id"]).selectExpr(
        *_METRIC_COLUMNS, "explode(array(month, 'all')) AS period"
    )

    probabilities_sql = ", ".join(
        double(percentile / 100) for percentile in percentiles
    )
    summaries_sql = ", ".join(
        f"""struct('{metric}' AS metric, count({metric}) AS n,
            percentile_approx({metric}, array({probabilities_sql}), {accuracy}) AS estimates)"""
        for metric in _METRIC_COLUMNS
    )
    labels_sql = ", ".join(f"{percentile:d}L" for percentile in percentiles)
    return (
        period_metrics.where("period IS NOT NULL")
        .groupBy("period")
        .agg(*aliased_columns(summaries=f"array({summaries_sql})"))
        .selectExpr("period", "inline(summaries)")
        .selectExpr("*", "posexplode(estimates) AS (place, value)")
        .selectExpr(
            "period", "metric", f"array({labels_sql})[place] AS pct", "n", "value"
        )
    )


def approx_ingredient_reach(
    dishes: DataFrame, menus: DataFrame, precision: int = 13
) -> DataFrame:
    """Estimate the number of distinct menus, venues and dish names that use each ingredient.

    Each count uses a HyperLogLog sketch with ``2 ** precision`` registers, giving about 1% error by default.
    Duplicates do not affect the sketches, so the dish rows are not deduplicated.
    """
    lines = explode_raw_lines(
        skew_safe_join(dishes, menus.selectExpr("menu_id", "venue_id"), ["menu_id"])
    )
    # Prefix dish names because the sketch skips empty strings.
    sketch_inputs = {
        "n_menus": "menu_id",
        "n_venues": "venue_id",
        "n_dish_names": "concat('.', dish_name)",
    }
    estimate_exprs = {
        name: f"hll_sketch_estimate(hll_sketch_agg({expr}, {precision}))"
        for name, expr in sketch_inputs.items()
    }
    return lines.groupBy("ingredient_key").agg(*aliased_columns(**estimate_exprs))


def approx_common_flagged_names(
    analysis: DataFrame,
    min_share: float = 0.003,
    max_items_tracked: int = 6000,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return the normalized dish names that account for at least ``min_share`` of each warning reason.

    A frequent-items sketch tracks up to ``max_items_tracked`` names. The default keeps the error of each
    count within 0.05% of the reason's total.
    """
    flagged_names = explode_dish_warnings(analysis, limits).selectExpr(
        "reason",
        f"{normalize_text('dish_name')} AS name_key",
        f"spark_partition_id() % {_MERGE_BUCKETS} AS lane",
    )
    partial_sketches = (
        flagged_names.where("name_key IS NOT NULL")
        .groupBy("reason", "lane")
        .agg(
            *aliased_columns(
                sketch=f"approx_top_k_accumulate(name_key, {max_items_tracked})",
                n_total="count(*)",
            )
        )
    )
    merged_sketches = partial_sketches.groupBy("reason").agg(
        *aliased_columns(
            sketch=f"approx_top_k_combine(sketch, {max_items_tracked})",
            n_total="sum(n_total)",
        )
    )
    counts_sql = f"inline(approx_top_k_estimate(sketch, {max_items_tracked})) AS (name_key, n_dishes)"
    return merged_sketches.selectExpr("reason", counts_sql, "n_total").where(
        f"n_dishes >= {double(min_share)} * n_total"
    )
