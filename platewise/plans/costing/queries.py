"""Queries for the full dish analysis and its intermediate steps."""

from pyspark.sql import DataFrame, SparkSession

from platewise.operators import analysis, factors, prices, recipes
from platewise.plans.inputs import load_analysis, load_costed_lines, load_cost_analysis
from platewise.scaling.checkpoints import new_checkpoint_path
from platewise.schema import DISH_KEY, RESULT_COLUMNS, STORED_SLOTS
from platewise.sinks.tables import publish_table
from platewise.sources.tables import Tables

_LINE_KEY = [*DISH_KEY, "slot"]


def analyze_dishes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each dish's cost, footprint, margin, profit and warnings, and publish them with all input columns."""
    tables = Tables(spark, data_dir)
    inputs = (
        tables.dishes,
        tables.optional("prices"),
        tables.optional("carbon_factors"),
        tables.menus,
    )
    published = publish_table(
        analysis.analyze_dishes(*inputs),
        f"{output or new_checkpoint_path(spark, 'dishes')}/analysis",
    )
    return published.selectExpr(
        *DISH_KEY, "dish_name", "selling_price", *RESULT_COLUMNS
    )


def dish_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dish's name, price, cost, margin, footprint and flag."""
    return analysis.dish_summary(load_analysis(spark, data_dir))


def low_margin_dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dishes whose margin is below 60%."""
    return analysis.low_margin_dishes(dish_summary(spark, data_dir))


def high_co2e_dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dishes whose footprint exceeds 3 kg CO2e."""
    return analysis.high_co2e_dishes(dish_summary(spark, data_dir))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of each menu, as uploaded."""
    return recipes.preview(Tables(spark, data_dir).dishes, slots=STORED_SLOTS)


def recipe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid ingredient of each dish, with its lookup key."""
    lines = recipes.recipe_lines(Tables(spark, data_dir).dishes)
    return lines.selectExpr(
        *_LINE_KEY, "ingredient", "ingredient_key", "qty_g", "cost_per_g"
    )


def valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw values of slots that have both an ingredient and a quantity."""
    lines = recipes.explode_slots(
        recipes.deduplicate_recipes(Tables(spark, data_dir).dishes)
    )
    return recipes.valid_lines(lines).selectExpr(
        *_LINE_KEY, "ingredient", "qty_g", "cost_per_g"
    )


def ingredient_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup key of each non-null ingredient, with or without a quantity."""
    lines = recipes.explode_slots(
        recipes.deduplicate_recipes(Tables(spark, data_dir).dishes)
    ).where("ingredient IS NOT NULL")
    return recipes.ingredient_keys(lines).selectExpr(
        *_LINE_KEY, "ingredient", "ingredient_key"
    )


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate prices by price list and ingredient, keeping the last row."""
    return prices.latest_prices(Tables(spark, data_dir).prices)


def with_carbon_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recipe line with its carbon factor, defaulting to 0 for unknown ingredients."""
    tables = Tables(spark, data_dir)
    lines = factors.with_carbon_factor(
        recipes.recipe_lines(tables.dishes), tables.carbon_factors
    )
    return lines.selectExpr(
        *_LINE_KEY, "ingredient_key", "qty_g", "has_factor", "co2e_per_kg"
    )


def with_unit_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recipe line with its inline cost per gram, falling back to the menu's price list."""
    tables = Tables(spark, data_dir)
    lines = analysis.costed_lines(tables.dishes, tables.prices, menus=tables.menus)
    return lines.selectExpr(
        *_LINE_KEY, "ingredient_key", "qty_g", "unit_cost", "cost_source"
    )


def costed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recipe line with its cost, its footprint and the provenance of their inputs."""
    return load_costed_lines(spark, data_dir).selectExpr(
        *_LINE_KEY,
        "ingredient_key",
        "qty_g",
        "has_factor",
        "co2e_per_kg",
        "list_price",
        "unit_cost",
        "cost_source",
        "line_cost",
        "line_co2e_kg",
    )


def dish_co2e(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the footprint of each dish that has a recipe."""
    tables = Tables(spark, data_dir)
    return analysis.dish_co2e(
        factors.with_carbon_factor(
            recipes.explode_raw_lines(tables.dishes), tables.carbon_factors
        )
    )


def dish_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost of each dish that has a recipe."""
    tables = Tables(spark, data_dir)
    lines = recipes.explode_raw_lines(
        prices.with_price_list(tables.dishes, tables.menus)
    )
    return analysis.dish_cost(prices.with_unit_cost(lines, tables.prices))


def dish_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dish's margin with its selling price and cost."""
    return load_cost_analysis(spark, data_dir).selectExpr(
        *DISH_KEY, "selling_price", "total_cost", "margin_pct"
    )


def dish_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dish's profit per portion with its selling price and cost."""
    return load_cost_analysis(spark, data_dir).selectExpr(
        *DISH_KEY, "selling_price", "total_cost", "profit"
    )


def co2e_per_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dish's kilograms of CO2e per euro of profit."""
    return load_analysis(spark, data_dir).selectExpr(
        *DISH_KEY, "co2e_kg", "profit", "co2e_per_profit"
    )


def dish_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dish's warning flags with the margin and footprint that determine them."""
    return load_analysis(spark, data_dir).selectExpr(
        *DISH_KEY, "margin_pct", "co2e_kg", "flag"
    )


def round_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each selling price to the nearest cent in both rounding modes, which can differ at half a cent."""
    dishes = recipes.deduplicate_dishes(Tables(spark, data_dir).dishes).selectExpr(
        *DISH_KEY,
        "selling_price",
        "selling_price AS exact_price",
        "selling_price AS scaled_price",
    )
    return analysis.round_measures(
        analysis.round_measures(dishes, ["exact_price"]), ["scaled_price"], "scaled"
    )
