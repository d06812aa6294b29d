"""Queries for what-if analyses and recommendations for flagged dishes."""

from pyspark.sql import DataFrame, SparkSession

from platewise.operators import remedies, scenarios, swaps
from platewise.plans.inputs import load_analysis, load_cost_analysis
from platewise.sources.tables import Tables


def builtin_factor_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each dish's footprint under the built-in carbon factors and those in ``data_dir``."""
    tables = Tables(spark, data_dir)
    return scenarios.builtin_factor_footprint(tables.dishes, tables.carbon_factors)


def analyze_with_shared_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyze all menus using a single price list merged from every price sheet."""
    tables = Tables(spark, data_dir)
    return scenarios.analyze_with_shared_prices(tables.dishes, tables.prices)


def four_slot_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyze recipes with a fourth ingredient and report the warnings missed when only three are read."""
    tables = Tables(spark, data_dir)
    return scenarios.four_slot_analysis(
        tables.dishes, tables.prices, tables.carbon_factors, tables.menus
    )


def hidden_loss_dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dishes that appear profitable only because some ingredient costs are missing."""
    tables = Tables(spark, data_dir)
    return scenarios.hidden_loss_dishes(tables.dishes, tables.prices, tables.menus)


def margin_after_price_creep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each current dish's margin using its venue's latest prices."""
    tables = Tables(spark, data_dir)
    return scenarios.margin_after_price_creep(
        tables.dishes, tables.prices, tables.menus, tables.price_lists
    )


def price_shock_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the impact of a 20% price increase for each ingredient, holding other prices constant."""
    tables = Tables(spark, data_dir)
    return scenarios.price_shock_exposure(tables.dishes, tables.prices, tables.menus)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dishes and menus flagged under alternative margin and carbon thresholds."""
    return scenarios.threshold_sweep(load_analysis(spark, data_dir))


def flagged_dish_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each warning's top contributing ingredient and the reduction in grams needed to meet the threshold."""
    tables = Tables(spark, data_dir)
    return remedies.flagged_dish_drivers(
        tables.dishes, tables.prices, tables.carbon_factors, tables.menus
    )


def target_selling_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum selling price that gives each low-margin or unpriced dish a 60% margin."""
    return remedies.target_selling_prices(load_cost_analysis(spark, data_dir))


def profit_carbon_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dishes on each menu's Pareto frontier of profit and carbon footprint."""
    return remedies.profit_carbon_frontier(load_analysis(spark, data_dir))


def carbon_cut_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the dishes to remove to reduce each menu's footprint by 20% with the least loss of profit."""
    return remedies.carbon_cut_list(load_analysis(spark, data_dir))


def lower_carbon_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each high-carbon dish to a lower-carbon one on its menu with no higher price and no lower profit."""
    return remedies.lower_carbon_alternatives(load_analysis(spark, data_dir))


def recipe_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest one ingredient substitution per flagged dish that is supported by other recipes and clears its warnings."""
    tables = Tables(spark, data_dir)
    return swaps.recipe_swaps(
        tables.dishes, tables.prices, tables.carbon_factors, tables.menus
    )
