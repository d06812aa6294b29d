"""Ingredient price forecasts."""

from pyspark.sql import DataFrame

from platewise.functions.columns import aliased_columns
from platewise.operators.price_trends import compute_monthly_medians
from platewise.scaling.checkpoints import checkpoint


def forecast_ingredient_prices(
    quotes: DataFrame, months_ahead: int = 3, min_months: int = 6
) -> DataFrame:
    """Forecast each ingredient's price at a constant monthly growth rate, from the latest month across all quotes.

    The trend is a least-squares fit to the log of the monthly median prices. Ingredients
    quoted in fewer than ``min_months`` months are excluded.
    """
    medians = checkpoint(compute_monthly_medians(quotes))
    points = medians.withColumn(
        "latest_month", medians.selectExpr("max(month_start)").scalar()
    ).selectExpr(
        "*", "months_between(month_start, latest_month) AS x", "ln(median_price) AS y"
    )
    trends = points.groupBy("ingredient", "latest_month").agg(
        *aliased_columns(
            n_months="count(*)", slope="regr_slope(y, x)", level="regr_intercept(y, x)"
        )
    )
    return (
        trends.where(f"n_months >= {min_months}")
        .selectExpr("*", f"explode(sequence(1, {months_ahead})) AS ahead")
        .selectExpr(
            "ingredient",
            "add_months(latest_month, ahead) AS month_start",
            "n_months",
            "exp(slope) AS monthly_growth",
            "exp(level + slope * ahead) AS forecast_price",
        )
    )
