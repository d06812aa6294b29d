"""Queries for ingredient purchase prices and price trends."""

from pyspark.sql import DataFrame, SparkSession

from platewise.models import forecasts
from platewise.operators import price_levels, price_trends
from platewise.operators.analysis import costed_lines
from platewise.plans.inputs import load_quotes
from platewise.scaling.checkpoints import new_checkpoint_path
from platewise.sinks.tables import publish_table
from platewise.sources.tables import Tables


def price_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each venue's ingredient price history as a table of validity intervals."""
    path = f"{output or new_checkpoint_path(spark, 'prices')}/price_history"
    return publish_table(price_trends.price_history(load_quotes(spark, data_dir)), path)


def price_creep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the change in each venue's ingredient prices and flag those that only increase."""
    return price_trends.price_creep(load_quotes(spark, data_dir))


def fill_prices_as_of_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing recipe line costs using the venue's latest price as of the menu upload."""
    tables = Tables(spark, data_dir)
    lines = costed_lines(tables.dishes, tables.prices, menus=tables.menus)
    return price_trends.fill_prices_as_of_upload(
        lines, tables.menus, load_quotes(spark, data_dir)
    )


def monthly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly market price of each ingredient."""
    return price_trends.monthly_price_index(load_quotes(spark, data_dir))


def forecast_ingredient_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each ingredient's price three months ahead from its trend."""
    return forecasts.forecast_ingredient_prices(load_quotes(spark, data_dir))


def venue_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each venue's purchase prices with those of other venues."""
    return price_levels.venue_price_levels(load_quotes(spark, data_dir))
