"""Price list lookups and unit costs for recipe lines.

Ingredient names in a price list are matched exactly, so an entry with surrounding whitespace never matches a recipe.
"""

from pyspark.sql import DataFrame

from platewise.functions.columns import aliased_columns
from platewise.scaling.checkpoints import stored_copy
from platewise.scaling.distributions import compute_lower_median
from platewise.scaling.joins import skew_safe_join, rows_for

PRICE_SQL = "nanvl(price_per_g, NULL)"


def latest_prices(prices: DataFrame) -> DataFrame:
    """Deduplicate by price list and ingredient, keeping the last row even if its price is null. Idempotent."""
    if "n_entries" in prices.columns:
        return prices
    entries = prices.where("ingredient IS NOT NULL").groupBy(
        "price_list_id", "ingredient"
    )
    return entries.agg(
        *aliased_columns(
            row_no="max(row_no)",
            price_per_g=f"max_by({PRICE_SQL}, row_no)",
            n_entries="count(DISTINCT row_no)",
        )
    )


def merge_price_lists(prices: DataFrame) -> DataFrame:
    """Merge all price lists into one price per ingredient, keeping the last row of the list with the highest ID.

    The ``price_list_id`` column is optional for a single list.
    """
    sort_key = (
        "struct(price_list_id, row_no)"
        if "price_list_id" in prices.columns
        else "row_no"
    )
    entries = prices.where("ingredient IS NOT NULL").groupBy("ingredient")
    return entries.agg(*aliased_columns(price_per_g=f"max_by({PRICE_SQL}, {sort_key})"))


def get_venue_quotes(prices: DataFrame, price_lists: DataFrame) -> DataFrame:
    """Return the positive deduplicated prices of registered price lists, with venue and upload time."""
    list_metadata = price_lists.selectExpr("price_list_id", "venue_id", "uploaded_at")
    positive_prices = (
        latest_prices(prices)
        .where("price_per_g > 0")
        .selectExpr("price_list_id", "ingredient", "price_per_g")
    )
    return skew_safe_join(positive_prices, list_metadata, ["price_list_id"], "inner")


def compute_market_prices(list_prices: DataFrame) -> DataFrame:
    """Compute ``median_price`` and ``n_quotes`` per ingredient from the positive prices in ``latest_prices`` output."""
    medians = compute_lower_median(
        list_prices.where("price_per_g > 0"), ["ingredient"], "price_per_g"
    )
    return medians.toDF("ingredient", "median_price", "n_quotes")


def materialize_latest_prices(prices: DataFrame | None) -> DataFrame | None:
    """Materialize ``latest_prices``, sorted by list within partitions, for jobs that repeatedly look up a few lists."""
    if prices is None:
        return None
    return stored_copy(latest_prices(prices).sortWithinPartitions("price_list_id"))


def filter_prices_for_menus(
    menus: DataFrame, prices: DataFrame | None
) -> DataFrame | None:
    """Filter ``prices`` to the lists referenced by ``menus``, so costing a few menus does not scan every list."""
    return None if prices is None else rows_for(prices, menus, ["price_list_id"])


def with_price_list(dishes: DataFrame, menus: DataFrame) -> DataFrame:
    """Append the ``price_list_id`` of each row's menu; null if the menu has none or is not registered."""
    return skew_safe_join(
        dishes, menus.selectExpr("menu_id", "price_list_id"), ["menu_id"]
    )


def with_unit_cost(lines: DataFrame, prices: DataFrame | None = None) -> DataFrame:
    """Append ``list_price``, ``unit_cost``, ``cost_source`` and ``line_cost``.

    A line's own cost takes precedence, even when it is 0. If ``lines`` has a ``price_list_id`` column,
    each line is priced from its list; otherwise all lines use one list merged from all of ``prices``.
    """
    priced_lines = (
        lines.selectExpr("*", "double(NULL) AS list_price")
        if prices is None
        else with_list_price(lines, prices)
    )
    return priced_lines.selectExpr(
        "*",
        "coalesce(cost_per_g, list_price) AS unit_cost",
        "CASE WHEN cost_per_g IS NOT NULL THEN 'own' WHEN list_price IS NOT NULL THEN 'list' ELSE 'none' END"
        " AS cost_source",
        f"{line_cost('qty_g', 'unit_cost')} AS line_cost",
    )


def with_list_price(
    lines: DataFrame, prices: DataFrame, how: str = "left"
) -> DataFrame:
    """Append only ``list_price``, as in ``with_unit_cost``. An ``inner`` join drops lines without a list price."""
    join_keys = {"ingredient_key": "ingredient"}
    if "price_list_id" in lines.columns:
        price_lookup = latest_prices(prices)
        join_keys = {"price_list_id": "price_list_id", **join_keys}
    else:
        price_lookup = merge_price_lists(prices)
    price_lookup = price_lookup.where("price_per_g IS NOT NULL").selectExpr(
        *join_keys.values(), "price_per_g AS list_price"
    )
    return skew_safe_join(lines, price_lookup, join_keys, how)


def line_cost(qty_g: str, unit_cost: str) -> str:
    """Return a SQL expression for the cost of a recipe line, which is 0 if the line is unpriced."""
    return f"(coalesce({qty_g} * {unit_cost}, 0D) + 0D)"
