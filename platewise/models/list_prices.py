"""Imputation of missing prices in price lists."""

from pyspark.sql import DataFrame

from platewise.functions.columns import double, aliased_columns
from platewise.functions.text import normalize_text
from platewise.models.fit import FitResult, deterministic_sum
from platewise.operators.prices import latest_prices
from platewise.scaling.checkpoints import stored_copy
from platewise.scaling.distributions import compute_lower_median
from platewise.scaling.joins import skew_safe_join

# Prices that differ from the ingredient's median by more than this factor are treated as typos or unit errors.
_MAX_PRICE_RATIO = 3

_SPLIT_EXPR = "if(price_per_g > 0, if(row_no % 10 = 0, 'test', 'train'), 'missing')"
_ENTRY_COLUMNS = ["price_list_id", "ingredient", "split", "price_per_g"]


def impute_list_prices(prices: DataFrame, price_lists: DataFrame) -> FitResult:
    """Compute ``predicted_price`` for each deduplicated entry as the ingredient effect times the price list effect.

    Priced rows whose ``row_no`` is a multiple of ten are held out. A list with no training data falls back
    to its venue's effect, and an unseen ingredient to the mean ingredient effect. The report compares the
    median relative error on the held-out rows with a baseline that predicts the ingredient's median price.
    """
    entries = skew_safe_join(
        latest_prices(prices),
        price_lists.selectExpr("price_list_id", "venue_id"),
        ["price_list_id"],
    )
    entries = entries.selectExpr(
        "*",
        f"{_SPLIT_EXPR} AS split",
        f"coalesce({normalize_text('ingredient')}, '') AS name",
    )
    entries = stored_copy(entries.selectExpr(*_ENTRY_COLUMNS, "venue_id", "name"))
    training = entries.where("split = 'train'")

    predictions = _predict(entries, _inlier_log_prices(training))
    baselines = training.groupBy("ingredient").agg(
        *aliased_columns(baseline="percentile_approx(price_per_g, 0.5)")
    )
    report = skew_safe_join(
        predictions.where("split = 'test'"), baselines, ["ingredient"], "inner"
    ).selectExpr(
        "count(*) AS n_test",
        "percentile_approx(abs(predicted_price / price_per_g - 1), 0.5) AS median_error",
        "percentile_approx(abs(baseline / price_per_g - 1), 0.5) AS baseline_median_error",
    )
    return FitResult(predictions, report)


def _inlier_log_prices(training: DataFrame) -> DataFrame:
    """Drop outliers and return each ``log_price`` with ``excess``, its residual from the ingredient's log median."""
    log_prices = skew_safe_join(
        training, compute_lower_median(training, ["name"], "price_per_g"), ["name"]
    ).selectExpr(
        "price_list_id",
        "venue_id",
        "name",
        "ln(price_per_g) AS log_price",
        "log_price - ln(median) AS excess",
    )
    return stored_copy(log_prices.where(f"abs(excess) <= ln({_MAX_PRICE_RATIO})"))


def _predict(entries: DataFrame, inliers: DataFrame) -> DataFrame:
    list_effects = inliers.groupBy("price_list_id").agg(
        *aliased_columns(list_level=_deterministic_mean("excess"))
    )
    venue_effects = (
        inliers.where("venue_id IS NOT NULL")
        .groupBy("venue_id")
        .agg(*aliased_columns(venue_level=_deterministic_mean("excess")))
    )
    with_list_effects = skew_safe_join(inliers, list_effects, ["price_list_id"])
    name_effects = stored_copy(
        with_list_effects.groupBy("name").agg(
            *aliased_columns(name_level=_deterministic_mean("log_price - list_level"))
        )
    )
    mean_name_effect = (
        name_effects.selectExpr(_deterministic_mean("name_level")).first()[0] or 0
    )

    for join_key, effects in {
        "name": name_effects,
        "price_list_id": list_effects,
        "venue_id": venue_effects,
    }.items():
        entries = skew_safe_join(entries, effects, [join_key])
    log_price_expr = f"coalesce(name_level, {double(mean_name_effect)}) + coalesce(list_level, venue_level, 0D)"
    return entries.selectExpr(
        *_ENTRY_COLUMNS, f"exp({log_price_expr}) AS predicted_price"
    )


def _deterministic_mean(expr: str) -> str:
    return f"try_divide({deterministic_sum(expr)}, count(*))"
