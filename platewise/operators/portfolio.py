"""Cross-menu aggregates: weekly venue metrics, monthly rollups and peer benchmarks."""

from pyspark.sql import DataFrame

from platewise.functions.calendar import month_start, week_start
from platewise.functions.columns import aliased_columns, sum_columns
from platewise.functions.metrics import DEFAULT_LIMITS, Limits
from platewise.functions.rounding import to_hundredths, mean_of_hundredths
from platewise.functions.text import normalize_text
from platewise.operators.menu_figures import (
    AVERAGE_EXPRS,
    build_additive_aggregates,
    aggregate_menu_totals,
)
from platewise.operators.revisions import MENU_FILE_KEY
from platewise.scaling.checkpoints import checkpoint
from platewise.scaling.distributions import (
    CONTAINS_MEDIAN_SQL,
    compute_distribution,
    compute_lower_median,
)
from platewise.scaling.joins import skew_safe_join
from platewise.schema import DISH_KEY

_ROLLUP_KEY = ["grain", "venue_id", "month_start"]
_PERCENTILE_COLUMNS = {
    "selling_price": "price_percentile",
    "margin_pct": "margin_percentile",
    "co2e_kg": "co2e_percentile",
}


def weekly_venue_view(
    analysis: DataFrame, menus: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return weekly counts and means per venue, using the latest upload of each menu as of that week.

    An upload's totals are added in the week it takes effect and subtracted in the week it is
    superseded. Running sums of these deltas give weekly snapshots without duplicating menus per week.
    Both window partitions hold at most one row per week, however many uploads a venue has.
    """
    profit_aggs = {
        "n_profits": "count(profit)",
        "profit_cents": f"sum({to_hundredths('profit')})",
    }
    metric_columns = [*build_additive_aggregates(), *profit_aggs]

    weekly_latest = menus.groupBy(
        *MENU_FILE_KEY, *aliased_columns(since=week_start("uploaded_at"))
    ).agg(*aliased_columns(menu_id="max(struct(uploaded_at, menu_id)).menu_id"))
    validity_intervals = weekly_latest.selectExpr(
        "*",
        "lead(since) OVER (PARTITION BY venue_id, file_name ORDER BY since) AS until",
    )
    deltas = (
        validity_intervals.join(
            aggregate_menu_totals(analysis, limits, **profit_aggs), "menu_id", "left"
        )
        .selectExpr(
            "venue_id",
            *metric_columns,
            "stack(2, since, 1L, until, -1L) AS (week_start, sign)",
        )
        .where("week_start IS NOT NULL")
    )
    week_spine = (
        menus.groupBy("venue_id")
        .agg(*aliased_columns(first_week=week_start("min(uploaded_at)")))
        .withColumn(
            "last_week", menus.selectExpr(week_start("max(uploaded_at)")).scalar()
        )
        .selectExpr(
            "venue_id",
            "explode(sequence(first_week, last_week, INTERVAL 7 DAYS)) AS week_start",
            "0L AS sign",
        )
    )
    weekly_deltas = (
        deltas.unionByName(week_spine, allowMissingColumns=True)
        .groupBy("venue_id", "week_start")
        .agg(
            *aliased_columns(
                n_menus="sum(sign)",
                **{name: f"coalesce(sum(sign * {name}), 0)" for name in metric_columns},
            )
        )
    )
    week_window = "OVER (PARTITION BY venue_id ORDER BY week_start)"
    running_totals = weekly_deltas.selectExpr(
        "venue_id",
        "week_start",
        *(
            f"sum({name}) {week_window} AS {name}"
            for name in ["n_menus", *metric_columns]
        ),
        f"if(row_number() {week_window} > 1, n_low, NULL) AS low_change",
    )
    return running_totals.selectExpr(
        "venue_id",
        "week_start",
        "n_menus",
        "n_dishes",
        "n_low",
        "n_high",
        f"{mean_of_hundredths('cost_cents', 'n_dishes')} AS avg_cost",
        f"{mean_of_hundredths('profit_cents', 'n_profits')} AS avg_profit",
        f"{mean_of_hundredths('co2e_hundredths', 'n_dishes')} AS avg_co2e",
        "low_change",
    )


def portfolio_rollup(
    analysis: DataFrame, menus: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return counts, means and the exact median margin by venue and month, with subtotals and a grand total."""
    uploads = menus.selectExpr(
        "menu_id", "venue_id", f"{month_start('uploaded_at')} AS month_start"
    )
    measures = analysis.selectExpr(
        "menu_id", "selling_price", "total_cost", "co2e_kg", "margin_pct", "profit"
    )
    dishes = checkpoint(skew_safe_join(measures, uploads, ["menu_id"], "inner"))

    aggregates = {
        "n_menus": "count(DISTINCT menu_id)",
        "n_loss": "count_if(profit < 0)",
        **build_additive_aggregates(limits),
    }
    venue_month_totals = dishes.groupBy("venue_id", "month_start").agg(
        *aliased_columns(**aggregates)
    )
    totals = (
        _expand_grouping_sets(venue_month_totals)
        .groupBy(*_ROLLUP_KEY)
        .agg(*sum_columns(aggregates))
    )
    medians = compute_lower_median(
        _expand_grouping_sets(dishes), _ROLLUP_KEY, "margin_pct"
    )
    return skew_safe_join(totals, medians, _ROLLUP_KEY).selectExpr(
        *_ROLLUP_KEY,
        "n_menus",
        "n_dishes",
        "n_low",
        "n_high",
        "n_loss",
        *AVERAGE_EXPRS,
        "median AS median_margin_pct",
    )


def _expand_grouping_sets(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "* EXCEPT (venue_id, month_start)",
        """stack(4,
            'venue_month', venue_id, month_start,
            'venue', venue_id, NULL,
            'month', NULL, month_start,
            'all', NULL, NULL) AS (grain, venue_id, month_start)""",
    )


def dish_peer_benchmark(analysis: DataFrame, menus: DataFrame) -> DataFrame:
    """Rank each priced dish in ``menus`` (usually the current ones) against dishes with the same name.

    Names used by only one venue are excluded. Percentile ranks come from value counts, so even the
    most frequent name scales only with its number of distinct prices, margins and footprints.
    """
    priced = skew_safe_join(
        analysis.where("selling_price > 0"),
        menus.selectExpr("menu_id", "venue_id"),
        ["menu_id"],
        "inner",
    )
    dishes = checkpoint(
        priced.selectExpr(
            *DISH_KEY,
            "venue_id",
            f"{normalize_text('dish_name')} AS name_key",
            *_PERCENTILE_COLUMNS,
        )
    )
    dishes = dishes.where("name_key IS NOT NULL")

    stack_args = ", ".join(f"'{metric}', {metric}" for metric in _PERCENTILE_COLUMNS)
    values = dishes.selectExpr(
        *DISH_KEY,
        "name_key",
        f"stack({len(_PERCENTILE_COLUMNS)}, {stack_args}) AS (metric, value)",
    )
    ranks = checkpoint(
        compute_distribution(values, ["name_key", "metric"], "value").where(
            "n_total >= 2"
        )
    )

    venue_counts = (
        dishes.groupBy("name_key")
        .agg(*aliased_columns(n_venues="count(DISTINCT venue_id)"))
        .where("n_venues >= 2")
    )
    medians = ranks.where(f"metric = 'selling_price' AND {CONTAINS_MEDIAN_SQL}")
    peer_stats = medians.selectExpr(
        "name_key", "n_total AS n_peers", "value AS median_price"
    ).join(venue_counts, "name_key")

    percentile_aggs = {
        name: f"max(100D * n_below / (n_total - 1)) FILTER (WHERE metric = '{metric}')"
        for metric, name in _PERCENTILE_COLUMNS.items()
    }
    ranked = skew_safe_join(values, ranks, ["name_key", "metric", "value"], "inner")
    percentiles = ranked.groupBy(*DISH_KEY, "name_key").agg(
        *aliased_columns(**percentile_aggs)
    )
    return skew_safe_join(percentiles, peer_stats, ["name_key"], "inner").selectExpr(
        *DISH_KEY, "name_key", "n_peers", "n_venues", "median_price", *percentile_aggs
    )
