"""Data quality checks for missing or suspect inputs that the analysis does not report."""

from pyspark.sql import DataFrame

from platewise.functions.columns import double, aliased_columns, sum_columns
from platewise.functions.slots import count_filled_slots, is_slot_filled, slot_count
from platewise.functions.text import strip_whitespace
from platewise.operators.analysis import build_costed_slots
from platewise.operators.prices import (
    PRICE_SQL,
    latest_prices,
    compute_market_prices,
    with_price_list,
)
from platewise.operators.recipes import conform_dishes, explode_raw_lines
from platewise.scaling.checkpoints import checkpoint
from platewise.scaling.joins import skew_safe_join
from platewise.scaling.ordered import (
    group_sum,
    build_ordered_groups,
    row_number,
    running_sum,
)
from platewise.schema import DISH_KEY, STANDARD_SLOTS, STORED_SLOTS, slot_numbers


def menu_data_gaps(
    dishes: DataFrame,
    menus: DataFrame,
    prices: DataFrame | None = None,
    factors: DataFrame | None = None,
) -> DataFrame:
    """Count data quality issues by type for every menu that has dishes or is registered."""
    partial_slot_count = " + ".join(
        f"bigint((ingredient_{slot} IS NULL) <> (qty_g_{slot} IS NULL))"
        for slot in slot_numbers(STANDARD_SLOTS)
    )
    row_aggs = {
        "n_dishes": "1L",
        "n_repeated_rows": "count(*) - 1",
        "n_nameless": "max(bigint(dish_name IS NULL))",
        "n_no_price": "max(bigint(selling_price IS NULL))",
        "n_no_recipe": f"max(bigint({count_filled_slots()} = 0))",
        "n_fourth_slot": f"max(bigint({is_slot_filled(STORED_SLOTS)}))",
        "n_half_slots": f"max({partial_slot_count})",
    }
    line_aggs = {
        "n_unpriced": slot_count("counted AND unit_cost IS NULL"),
        "n_no_factor": slot_count("counted AND NOT has_factor"),
        "n_bad_qty": slot_count("qty_g <= 0"),
    }
    row_gaps = (
        conform_dishes(dishes, STORED_SLOTS)
        .groupBy(*DISH_KEY)
        .agg(*aliased_columns(**row_aggs))
    )
    line_gaps = (
        build_costed_slots(dishes, prices, factors, menus)
        .groupBy(*DISH_KEY)
        .agg(*aliased_columns(**line_aggs))
    )

    count_columns = [*row_aggs, *line_aggs]
    totals = (
        row_gaps.join(line_gaps.hint("merge"), DISH_KEY)
        .groupBy("menu_id")
        .agg(*sum_columns(count_columns))
    )
    return totals.join(
        menus.selectExpr("menu_id", "true AS listed"), "menu_id", "full"
    ).selectExpr(
        "menu_id",
        "listed IS NOT NULL AS registered",
        *(f"coalesce({name}, 0) AS {name}" for name in count_columns),
    )


def unknown_ingredients(lines: DataFrame, factors: DataFrame) -> DataFrame:
    """Rank the recipe ingredients that have no emission factor by usage, highest first.

    ``coverage_pct`` is the cumulative percentage of all recipe lines that would have a factor if one
    were added for this ingredient and every higher-ranked ingredient.
    """
    usage = lines.groupBy("ingredient_key").agg(
        *aliased_columns(n_lines="count(*)", n_menus="count(DISTINCT menu_id)")
    )
    usage = checkpoint(
        skew_safe_join(
            usage,
            factors.selectExpr("ingredient", "true AS known"),
            {"ingredient_key": "ingredient"},
        )
    )
    total_lines = usage.selectExpr("sum(n_lines)").scalar()

    # All unmatched ingredients form a single group, which is split like any other group if it is large.
    ranked = build_ordered_groups(
        usage.where("known IS NULL"), ["known"], ["n_lines DESC", "ingredient_key"]
    ).add(
        position=row_number(),
        lines_added=running_sum("n_lines"),
        lines_unknown=group_sum("n_lines"),
    )
    return (
        ranked.rows()
        .withColumn("all_lines", total_lines)
        .selectExpr(
            "ingredient_key",
            "n_lines",
            "n_menus",
            "position",
            "100D * (all_lines - lines_unknown + lines_added) / all_lines AS coverage_pct",
        )
    )


def price_list_audit(
    prices: DataFrame, price_lists: DataFrame, dishes: DataFrame, menus: DataFrame
) -> DataFrame:
    """Count each price list's overridden, unmatchable and unused entries, and the prices its menus need but lack."""
    entries = prices.groupBy("price_list_id", "ingredient").agg(
        *aliased_columns(
            n_entries="count(DISTINCT row_no)",
            price=f"max_by({PRICE_SQL}, row_no)",
            any_price=f"max({PRICE_SQL})",
        )
    )
    required_ingredients = (
        explode_raw_lines(
            with_price_list(dishes, menus).where("price_list_id IS NOT NULL")
        )
        .selectExpr("price_list_id", "ingredient_key AS ingredient")
        .distinct()
        .selectExpr("*", "true AS needed")
    )
    ingredients = entries.join(
        required_ingredients, ["price_list_id", "ingredient"], "full"
    ).selectExpr("*", "n_entries IS NOT NULL AND ingredient IS NOT NULL AS listed")
    count_aggs = {
        "n_rows": "sum(n_entries)",
        "n_nameless": "sum(n_entries) FILTER (WHERE ingredient IS NULL)",
        "n_names": "count_if(listed)",
        "n_overridden": "sum(n_entries - 1) FILTER (WHERE listed)",
        "n_padded": f"count_if(listed AND ingredient <> {strip_whitespace('ingredient')})",
        "n_blanked": "count_if(listed AND price IS NULL AND any_price IS NOT NULL)",
        "n_unused": "count_if(listed AND needed IS NULL)",
        "n_missing": "count_if(needed AND price IS NULL)",
    }
    audits = ingredients.groupBy("price_list_id").agg(*aliased_columns(**count_aggs))
    return (
        audits.join(
            price_lists.selectExpr("price_list_id", "true AS registered"),
            "price_list_id",
            "full",
        )
        .where("registered OR n_rows > 0")
        .selectExpr(
            "price_list_id", *(f"coalesce({name}, 0) AS {name}" for name in count_aggs)
        )
    )


def price_outliers(
    prices: DataFrame, ratio: float = 5, min_quotes: int = 5
) -> DataFrame:
    """Return list prices that are non-positive or differ from the market median by more than a factor of ``ratio``."""
    effective_prices = checkpoint(
        latest_prices(prices).where("price_per_g IS NOT NULL").drop("n_entries")
    )
    reason = f"""CASE
        WHEN price_per_g <= 0 THEN 'not_positive'
        WHEN n_quotes < {min_quotes} THEN NULL
        WHEN price_per_g > {double(ratio)} * median_price THEN 'too_high'
        WHEN {double(ratio)} * price_per_g < median_price THEN 'too_low'
    END"""
    return (
        skew_safe_join(
            effective_prices, compute_market_prices(effective_prices), ["ingredient"]
        )
        .selectExpr(
            *effective_prices.columns,
            "median_price",
            "coalesce(n_quotes, 0) AS n_quotes",
            f"{reason} AS reason",
        )
        .where("reason IS NOT NULL")
    )


def stale_inline_costs(
    costed_lines: DataFrame, min_ratio: float = 0.9, max_ratio: float = 1.1
) -> DataFrame:
    """Return inline recipe costs whose ratio to the menu's list price, which they override, is out of range."""
    too_low = f"unit_cost < {double(min_ratio)} * list_price"
    too_high = f"unit_cost > {double(max_ratio)} * list_price"
    return costed_lines.where(
        f"cost_per_g IS NOT NULL AND list_price > 0 AND ({too_low} OR {too_high})"
    ).selectExpr(
        *DISH_KEY,
        "slot",
        "ingredient_key",
        "unit_cost AS own_cost",
        "list_price",
        f"if({too_low}, 'under', 'over') AS direction",
        "qty_g * (list_price - unit_cost) + 0D AS cost_gap",
    )


def duplicate_recipes(dishes: DataFrame) -> DataFrame:
    """Return one row per recipe shared by multiple dishes, keyed by its first dish, with counts and price range.

    A recipe is identified by its ingredients and quantities, regardless of order. Dishes are grouped
    by a 128-bit hash of the recipe, which avoids pairwise comparison.
    """
    line_structs = ", ".join(
        f"if({is_slot_filled(slot)}, struct({strip_whitespace(f'ingredient_{slot}')} AS key, qty_g_{slot} + 0D AS qty_g), NULL)"
        for slot in slot_numbers(STANDARD_SLOTS)
    )
    recipe_key = ["print_a", "print_b", "n_lines"]
    recipes = (
        conform_dishes(dishes)
        .selectExpr(
            *DISH_KEY,
            "dish_name",
            "selling_price",
            f"sort_array(array({line_structs})) AS lines",
            "xxhash64(0, lines) AS print_a",
            "xxhash64(1, lines) AS print_b",
            f"{count_filled_slots()} AS n_lines",
        )
        .where("n_lines > 0")
        .drop("lines")
        .distinct()
    )
    # Count each dish once by menu and once by name, so that one aggregation yields both distinct counts.
    partial_counts = (
        recipes.selectExpr(
            "*", "stack(2, menu_id, NULL, NULL, dish_name) AS (menu, name)"
        )
        .groupBy(*recipe_key, "menu", "name")
        .agg(
            *aliased_columns(
                n="count(*)",
                first_row="min(row_no)",
                lowest="min(selling_price)",
                highest="max(selling_price)",
            )
        )
    )
    recipe_stats = partial_counts.groupBy(*recipe_key).agg(
        *aliased_columns(
            menu_id="min(menu)",
            row_no="min_by(first_row, menu)",
            n_dishes="sum(if(menu IS NULL, 0, n))",
            n_menus="count(menu)",
            n_names="count(name)",
            min_price="min(lowest)",
            max_price="max(highest)",
        )
    )
    return recipe_stats.where("n_dishes >= 2").selectExpr(
        *DISH_KEY, "* EXCEPT (menu_id, row_no, print_a, print_b)"
    )
