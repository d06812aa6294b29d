"""Four-week forecasts of portions sold per venue and dish.

An item's level is a weighted geometric mean of its recent weekly sales, which is robust to a single tenfold outlier.
The forecast scales that level by a ratio that depends on the forecast horizon and on which recent weeks had any
sales. The ratios are estimated as medians over all earlier four-week periods of all items.
"""

from pyspark.sql import DataFrame

from platewise.functions.columns import aliased_columns
from platewise.functions.text import normalize_text
from platewise.models.fit import FitResult, deterministic_sum
from platewise.operators.sales import EXPLODE_SALES_SQL, collect_sales_by_dish
from platewise.scaling.checkpoints import stored_copy
from platewise.scaling.joins import skew_safe_join
from platewise.scaling.sizes import spread
from platewise.schema import DISH_KEY

_ITEM_KEY = ["venue_id", "name_key"]
_WEEKS, _DAYS = 4, 28
_WEEKLY_DECAY = 0.75


def forecast_dish_sales(
    dish_sales: DataFrame, dishes: DataFrame, menus: DataFrame
) -> FitResult:
    """Forecast four weeks for each venue and normalized dish name with sales in the four weeks up to the origin.

    The forecast origin of the ``future`` split is the latest week with a sale. The ``test`` origin is four weeks
    earlier, and later sales do not leak into its forecasts. The report compares the test mean absolute error with
    a naive baseline that repeats the origin week's sales.
    """
    examples = stored_copy(
        _build_forecast_examples(_aggregate_weekly_sales(dish_sales, dishes, menus))
    )

    # Periods count back from 0. Rounding and capping keep the ratios low-cardinality, so exact medians are cheap.
    training = examples.where("period > 0 AND level > 0").selectExpr(
        "*", "explode(sequence(0, int(period > 1))) AS pupil"
    )
    ratio_expr = "round(least(greatest(actual / level, 0), 3), 2)"
    ratio_counts = training.groupBy(
        "pupil", "pattern", "ahead", *aliased_columns(share=ratio_expr)
    ).agg(*aliased_columns(n="count(*)"))
    median_ratios = stored_copy(
        ratio_counts.groupBy("pupil", "pattern", "ahead").agg(
            *aliased_columns(share="percentile(share, 0.5, n)")
        )
    )

    join_keys = {"period": "pupil", "pattern": "pattern", "ahead": "ahead"}
    forecasts = skew_safe_join(
        examples.where("period <= 1"), median_ratios, join_keys
    ).selectExpr(
        *_ITEM_KEY,
        "date_add(origin, 7 * ahead) AS week_start",
        "if(period = 0, 'future', 'test') AS split",
        "if(period = 0, NULL, actual) AS actual_portions",
        "round(level * coalesce(share, pattern % 2), 3) AS forecast_portions",
        "latest",
    )
    report = forecasts.where("split = 'test'").selectExpr(
        "count(*) AS n_test_rows",
        "avg(abs(forecast_portions - actual_portions)) AS error",
        "avg(abs(latest - actual_portions)) AS baseline_error",
    )
    return FitResult(forecasts.drop("latest"), report)


def _aggregate_weekly_sales(
    dish_sales: DataFrame, dishes: DataFrame, menus: DataFrame
) -> DataFrame:
    """Sum ``portions`` per item and week. ``age`` is the number of days before ``last_week``, the latest week overall."""
    dish_names = (
        dishes.selectExpr(*DISH_KEY, f"{normalize_text('dish_name')} AS name_key")
        .repartition(*DISH_KEY)
        .distinct()
    )
    sales_by_dish = collect_sales_by_dish(dish_sales).join(
        dish_names.where("name_key IS NOT NULL"), DISH_KEY
    )
    sales_by_dish = skew_safe_join(
        sales_by_dish, menus.select("menu_id", "venue_id"), ["menu_id"], "inner"
    )
    # Explode the weeks only after this final shuffle. All later per-item steps reuse its partitioning.
    sales = spread(sales_by_dish, *_ITEM_KEY).selectExpr(*_ITEM_KEY, EXPLODE_SALES_SQL)
    weekly_sales = sales.groupBy(*_ITEM_KEY, "week_start").agg(
        *aliased_columns(portions="sum(portions)")
    )
    weekly_sales = weekly_sales.withColumn(
        "last_week", dish_sales.selectExpr("max(week_start)").scalar()
    )
    return weekly_sales.selectExpr("*", "datediff(last_week, week_start) AS age")


def _build_forecast_examples(weekly_sales: DataFrame) -> DataFrame:
    """Build one row per item, period and horizon (``ahead``), with features as of the origin and the ``actual`` sales."""
    periods_expr = f"explode(sequence(greatest(int(age DIV {_DAYS}) - 1, 0), int(age DIV {_DAYS}) + 1)) AS period"
    lagged_sales = weekly_sales.selectExpr("*", periods_expr).selectExpr(
        "*", f"age - period * {_DAYS} AS lag"
    )
    weight = f"if(lag >= 0 AND portions > 0, pow({_WEEKLY_DECAY}D, lag / 7), 0)"
    actuals = ", ".join(
        f"{week}, sum(if(lag = {-7 * week}, portions, 0))"
        for week in range(1, _WEEKS + 1)
    )
    item_periods = lagged_sales.groupBy(
        *_ITEM_KEY,
        "period",
        *aliased_columns(origin=f"date_sub(last_week, period * {_DAYS})"),
    ).agg(
        *aliased_columns(
            is_active=f"any(lag >= 0 AND lag < {_DAYS})",
            pattern=f"bit_or(if(lag >= 0 AND lag < {_DAYS + 14} AND portions > 0, shiftleft(1, int(lag DIV 7)), 0))",
            log_level=f"try_divide({deterministic_sum(f'{weight} * ln(greatest(portions, 1))')}, {deterministic_sum(weight)})",
            latest="sum(if(lag = 0, portions, 0))",
            actuals=f"map({actuals})",
        )
    )
    feature_exprs = (
        "period",
        "origin",
        "pattern",
        "coalesce(exp(log_level), 0) AS level",
        "latest",
    )
    return item_periods.where("is_active").selectExpr(
        *_ITEM_KEY, *feature_exprs, "explode(actuals) AS (ahead, actual)"
    )
