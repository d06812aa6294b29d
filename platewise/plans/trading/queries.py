"""Queries for metrics weighted by sales volume."""

from pyspark.sql import DataFrame, SparkSession

from platewise.operators import price_changes, sales, usage
from platewise.plans.inputs import load_analysis, load_cost_analysis, load_quotes
from platewise.scaling.checkpoints import new_checkpoint_path
from platewise.sinks.tables import publish_table
from platewise.sources.tables import Tables


def menu_engineering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each menu's dishes by popularity and profit, with sales-weighted cost and footprint."""
    return sales.menu_engineering(
        load_analysis(spark, data_dir), Tables(spark, data_dir).dish_sales
    )


def weekly_trading_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish weekly revenue, profit and emissions per venue, plus a table of sales that could not be booked."""
    tables = Tables(spark, data_dir)
    output = output or new_checkpoint_path(spark, "trading")
    ledger = _build_sales_ledger(tables, tables.carbon_factors)
    publish_table(ledger.unbooked, f"{output}/unbooked_sales")
    return publish_table(
        sales.weekly_trading_results(ledger.booked), f"{output}/weekly_results"
    )


def profit_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each venue's weekly profit change into price, cost, volume, mix and dish range effects."""
    return sales.profit_bridge(_build_sales_ledger(Tables(spark, data_dir)).booked)


def price_change_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of each selling price change on volume and profit, and each venue's price sensitivity."""
    tables = Tables(spark, data_dir)
    return price_changes.price_change_effects(
        load_cost_analysis(spark, data_dir), tables.menus, tables.dish_sales
    )


def weekly_ingredient_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly grams used, spend and footprint per venue and ingredient from sales, including preparations."""
    tables = Tables(spark, data_dir)
    quotes = load_quotes(spark, data_dir)
    portion_usage = usage.compute_portion_usage(tables.dishes)
    return usage.weekly_ingredient_usage(
        tables.dish_sales, portion_usage, tables.menus, quotes, tables.carbon_factors
    )


def _build_sales_ledger(
    tables: Tables, factors: DataFrame | None = None
) -> sales.SalesLedger:
    return sales.book_sales(
        tables.dish_sales,
        tables.dishes,
        tables.menus,
        tables.prices,
        tables.price_lists,
        factors,
    )
