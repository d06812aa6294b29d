"""Input loaders shared by most queries."""

from pyspark.sql import DataFrame, SparkSession

from platewise.operators.analysis import analyze_dishes, costed_lines
from platewise.operators.prices import get_venue_quotes
from platewise.sources.tables import Tables


def load_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyze all dishes using their menus' price lists and the carbon factors in ``data_dir``."""
    tables = Tables(spark, data_dir)
    return analyze_dishes(
        tables.dishes, tables.prices, tables.carbon_factors, tables.menus
    )


def load_cost_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dish analysis with financial metrics only. Does not require the carbon factor table."""
    tables = Tables(spark, data_dir)
    return analyze_dishes(tables.dishes, tables.prices, menus=tables.menus).drop(
        "co2e_kg", "co2e_per_profit", "flag"
    )


def load_footprint_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dish analysis with carbon metrics only. Does not require the price table."""
    tables = Tables(spark, data_dir)
    analysis = analyze_dishes(tables.dishes, factors=tables.carbon_factors)
    return analysis.drop(
        "total_cost", "margin_pct", "profit", "co2e_per_profit", "flag"
    )


def load_costed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all recipe lines with their unit costs and carbon factors."""
    tables = Tables(spark, data_dir)
    return costed_lines(
        tables.dishes, tables.prices, tables.carbon_factors, tables.menus
    )


def load_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all price quotes for each venue."""
    tables = Tables(spark, data_dir)
    return get_venue_quotes(tables.prices, tables.price_lists)
