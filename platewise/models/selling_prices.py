"""Regression model that predicts a dish's typical selling price from its recipe."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, log

from platewise.functions.columns import double, aliased_columns
from platewise.functions.slots import slot_count, slot_sum
from platewise.models.fit import FitResult, log_scale, steady, with_venue_split
from platewise.operators.analysis import build_costed_slots, aggregate_dish_totals
from platewise.operators.prices import latest_prices, compute_market_prices
from platewise.scaling.checkpoints import checkpoint
from platewise.scaling.distributions import compute_lower_median
from platewise.scaling.joins import skew_safe_join
from platewise.schema import DISH_KEY, STANDARD_SLOTS, STORED_SLOTS

# A venue's own costs are often missing or in the wrong unit, so the recipe is also valued at market prices.
FEATURES = {
    "log_market_cost": log_scale("market_cost"),
    "log_market_cost_squared": "pow(log_market_cost, 2)",
    "log_own_cost": log_scale("total_cost"),
    "log_own_cost_squared": "pow(log_own_cost, 2)",
    "log_co2e": log_scale("co2e_kg"),
    "lacks_main_ingredient": "double(n_main_valued = 0)",
}
_MIN_QUOTES = 3


def suggest_selling_prices(
    dishes: DataFrame, prices: DataFrame, factors: DataFrame | None, menus: DataFrame
) -> FitResult:
    """Compute ``suggested_price`` for every dish with a recipe by regressing log price on cost and footprint.

    The model is fitted on the ``train`` split only. The report compares the mean absolute error on
    the ``test`` split with a baseline that always predicts the median training price.
    """
    market_prices = compute_market_prices(latest_prices(prices)).where(
        f"n_quotes >= {_MIN_QUOTES}"
    )
    lines = skew_safe_join(
        build_costed_slots(dishes, prices, factors, menus, STORED_SLOTS),
        market_prices,
        {"ingredient_key": "ingredient"},
    )
    totals = aggregate_dish_totals(
        lines,
        n_counted=slot_count(f"counted AND slot <= {STANDARD_SLOTS}"),
        market_cost=slot_sum("greatest(qty_g, 0D) * median_price", STORED_SLOTS),
        n_main_valued=slot_count(
            "slot = 1 AND qty_g >= 1 AND median_price IS NOT NULL"
        ),
    )
    columns = aliased_columns(
        split="if(selling_price > 0, venue_split, 'unpriced')", **FEATURES
    )
    with_recipe = with_venue_split(totals.where("n_counted > 0"), menus)
    examples = checkpoint(with_recipe.select(*DISH_KEY, "selling_price", *columns))
    training = examples.where("split = 'train'")
    predictions = examples.selectExpr(
        *DISH_KEY,
        "split",
        "selling_price",
        f"{_build_price_sql(training)} AS suggested_price",
    )

    baseline = (
        compute_lower_median(training, ["split"], "selling_price")
        .select("median")
        .scalar()
    )
    report = (
        predictions.where("split = 'test'")
        .withColumn("baseline", baseline)
        .selectExpr(
            "count(*) AS n_test",
            "avg(abs(suggested_price - selling_price)) AS mean_error",
            "avg(abs(baseline - selling_price)) AS baseline_mean_error",
        )
    )
    return FitResult(predictions, report)


def _build_price_sql(training: DataFrame) -> str:
    """Fit the model and return SQL for the predicted price, rounded to cents and clamped to the training range."""
    min_price, max_price = training.selectExpr(
        "min(selling_price)", "max(selling_price)"
    ).first()
    if min_price == max_price:
        return double(min_price or 1)
    examples = training.select(
        log("selling_price").alias("label"),
        array_to_vector(array(*FEATURES)).alias("features"),
    )
    model = LinearRegression(solver="normal", regParam=1e-3).fit(examples)
    terms = [
        f"{double(steady(weight))} * {name}"
        for name, weight in zip(FEATURES, model.coefficients)
    ]
    price_expr = f"exp({' + '.join([double(steady(model.intercept)), *terms])})"
    return f"greatest(least(rint({price_expr} * 100D) / 100D, {double(max_price)}), {double(min_price)})"
