"""Data quality audits for missing values, entry errors and duplicates in venue uploads."""

from pyspark.sql import DataFrame, SparkSession

from platewise.operators import menu_similarity, quality, spelling
from platewise.operators.analysis import costed_lines
from platewise.operators.recipes import recipe_lines
from platewise.sources.tables import Tables


def menu_data_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per menu, the missing and suspect inputs that the analysis does not flag."""
    tables = Tables(spark, data_dir)
    return quality.menu_data_gaps(
        tables.dishes, tables.menus, tables.prices, tables.carbon_factors
    )


def unknown_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank ingredients that default to a zero footprint by priority for adding a carbon factor."""
    tables = Tables(spark, data_dir)
    return quality.unknown_ingredients(
        recipe_lines(tables.dishes), tables.carbon_factors
    )


def match_unknown_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest known ingredient for each misspelled name."""
    tables = Tables(spark, data_dir)
    return spelling.match_unknown_ingredients(
        recipe_lines(tables.dishes), tables.carbon_factors
    )


def ingredient_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each ingredient name in recipes and price lists to a canonical spelling."""
    tables = Tables(spark, data_dir)
    return spelling.ingredient_spelling_groups(tables.dishes, tables.prices)


def price_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each price list for entries that have no effect and missing ingredients that its menus need."""
    tables = Tables(spark, data_dir)
    return quality.price_list_audit(
        tables.prices, tables.price_lists, tables.dishes, tables.menus
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find list prices that are likely typos or unit errors."""
    return quality.price_outliers(Tables(spark, data_dir).prices)


def stale_inline_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inline recipe costs that differ from the menu's price list by more than 10%."""
    tables = Tables(spark, data_dir)
    return quality.stale_inline_costs(
        costed_lines(tables.dishes, tables.prices, menus=tables.menus)
    )


def duplicate_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate recipes within or across menus."""
    return quality.duplicate_recipes(Tables(spark, data_dir).dishes)


def menu_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group menus derived from one another through revisions or copying."""
    return menu_similarity.menu_families(Tables(spark, data_dir).dishes)


def similar_menus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of menus that share at least 60% of their dishes. A few pairs may be missed."""
    return menu_similarity.similar_menus(Tables(spark, data_dir).dishes)
