"""Sketch-based and ML queries. Each model writes its evaluation metrics to the ``report`` table and logs them."""

import logging

from pyspark.sql import DataFrame, SparkSession

from platewise.models import (
    carbon_screen,
    list_prices,
    sales_forecast,
    segments,
    selling_prices,
)
from platewise.models.fit import FitResult
from platewise.operators import sketches
from platewise.plans.inputs import load_analysis, load_footprint_analysis
from platewise.scaling.checkpoints import new_checkpoint_path
from platewise.sinks.tables import publish_table
from platewise.sources.tables import Tables

_log = logging.getLogger(__name__)


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of cost, margin, profit and footprint, per upload month and overall."""
    return sketches.approx_metric_quantiles(
        load_analysis(spark, data_dir), Tables(spark, data_dir).menus
    )


def approx_ingredient_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct menus, venues and dish names that use each ingredient."""
    tables = Tables(spark, data_dir)
    return sketches.approx_ingredient_reach(tables.dishes, tables.menus)


def approx_common_flagged_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent dish names for each warning."""
    return sketches.approx_common_flagged_names(load_analysis(spark, data_dir))


def suggest_selling_prices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each dish's typical selling price from its recipe."""
    tables = Tables(spark, data_dir)
    fit = selling_prices.suggest_selling_prices(
        tables.dishes, tables.prices, tables.carbon_factors, tables.menus
    )
    return _report_fit(fit, output or new_checkpoint_path(spark, "selling-prices"))


def impute_list_prices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate a price for every price list entry, including those with missing prices."""
    tables = Tables(spark, data_dir)
    fit = list_prices.impute_list_prices(tables.prices, tables.price_lists)
    return _report_fit(fit, output or new_checkpoint_path(spark, "list-prices"))


def predict_high_co2e_from_name(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the probability that each dish is high-carbon from its name alone."""
    fit = carbon_screen.predict_high_co2e_from_name(
        load_footprint_analysis(spark, data_dir), Tables(spark, data_dir).menus
    )
    return _report_fit(fit, output or new_checkpoint_path(spark, "carbon-screen"))


def dish_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster dishes into six segments by selling price, cost and footprint."""
    return _report_fit(
        segments.dish_segments(load_analysis(spark, data_dir)),
        output or new_checkpoint_path(spark, "segments"),
    )


def forecast_dish_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast portions sold per venue and dish for the next four weeks and for a four-week holdout period."""
    tables = Tables(spark, data_dir)
    fit = sales_forecast.forecast_dish_sales(
        tables.dish_sales, tables.dishes, tables.menus
    )
    return _report_fit(fit, output or new_checkpoint_path(spark, "sales-forecast"))


def _report_fit(fit: FitResult, output: str) -> DataFrame:
    report = publish_table(fit.report, f"{output}/report")
    if _log.isEnabledFor(logging.INFO):
        _log.info("%s/report: %s", output, [row.asDict() for row in report.collect()])
    return fit.rows
