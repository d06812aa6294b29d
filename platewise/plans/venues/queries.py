"""Queries that aggregate and compare across menus, venues and time."""

from pyspark.sql import DataFrame, SparkSession

from platewise.operators import ingredients, portfolio, revisions
from platewise.operators.analysis import analyze_selected_menus
from platewise.plans.inputs import load_analysis, load_costed_lines
from platewise.scaling.checkpoints import stored_copy
from platewise.sources.tables import Tables


def weekly_venue_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each venue's weekly margins and footprint over the menus active that week."""
    return portfolio.weekly_venue_view(
        load_analysis(spark, data_dir), Tables(spark, data_dir).menus
    )


def portfolio_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up all uploads by venue and month, with subtotals and a grand total."""
    return portfolio.portfolio_rollup(
        load_analysis(spark, data_dir), Tables(spark, data_dir).menus
    )


def menu_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dishes added, removed or changed between successive uploads of a menu."""
    return revisions.menu_revision_diff(
        load_analysis(spark, data_dir), Tables(spark, data_dir).menus
    )


def dish_peer_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each current dish's price, margin and footprint against peers with the same name."""
    tables = Tables(spark, data_dir)
    latest_menus = stored_copy(revisions.get_latest_menus(tables.menus))
    analysis = analyze_selected_menus(
        tables.dishes, tables.prices, tables.carbon_factors, latest_menus
    )
    return portfolio.dish_peer_benchmark(analysis, latest_menus)


def ingredient_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each venue's recipe cost and footprint by ingredient."""
    return ingredients.ingredient_contribution(
        load_costed_lines(spark, data_dir), Tables(spark, data_dir).menus
    )


def ingredient_pairings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequently co-occurring ingredient pairs and triples, and how often their dishes are flagged."""
    return ingredients.ingredient_pairings(load_analysis(spark, data_dir))
