"""Ingredient contributions to cost and footprint, and frequent ingredient combinations."""

from itertools import combinations

from pyspark.sql import DataFrame

from platewise.functions.columns import aliased_columns
from platewise.functions.metrics import DEFAULT_LIMITS, Limits
from platewise.functions.slots import is_slot_filled
from platewise.functions.text import strip_whitespace
from platewise.scaling.checkpoints import checkpoint
from platewise.scaling.joins import skew_safe_join
from platewise.schema import STANDARD_SLOTS, slot_numbers

_INGREDIENT_COLUMNS = ["ingredient_a", "ingredient_b", "ingredient_c"]


def ingredient_contribution(costed_lines: DataFrame, menus: DataFrame) -> DataFrame:
    """Compute each ingredient's share of its venue's recipe cost and footprint, assuming one portion per dish."""
    lines = skew_safe_join(
        costed_lines.where("qty_g > 0"),
        menus.selectExpr("menu_id", "venue_id"),
        ["menu_id"],
        "inner",
    )
    totals = checkpoint(
        lines.groupBy("venue_id", "ingredient_key").agg(
            *aliased_columns(
                n_lines="count(*)",
                n_menus="count(DISTINCT menu_id)",
                n_unpriced="count_if(unit_cost IS NULL)",
                total_qty_g="sum(qty_g)",
                total_cost="sum(line_cost)",
                total_co2e_kg="sum(line_co2e_kg)",
            )
        )
    )
    venue_totals = totals.groupBy("venue_id").agg(
        *aliased_columns(
            venue_cost="sum(total_cost)", venue_co2e_kg="sum(total_co2e_kg)"
        )
    )
    return skew_safe_join(totals, venue_totals, ["venue_id"]).selectExpr(
        *totals.columns,
        "try_divide(100D * total_cost, venue_cost) + 0D AS cost_share_pct",
        "try_divide(100D * total_co2e_kg, venue_co2e_kg) + 0D AS co2e_share_pct",
    )


def ingredient_pairings(
    analysis: DataFrame,
    min_dishes: int = 3,
    inverse_min_support: int = 2000,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Find ingredient pairs and triples in at least ``min_dishes`` recipes, with support >= ``1 / inverse_min_support``.

    ``lift`` is the ratio of observed co-occurrence to that expected under independence. A recipe has at most
    eight itemsets, so a single aggregation counts them all; the empty itemset gives the total recipe count.
    """
    key_exprs = ", ".join(
        f"if({is_slot_filled(slot)}, {strip_whitespace(f'ingredient_{slot}')}, '')"
        for slot in slot_numbers(STANDARD_SLOTS)
    )
    recipes = analysis.selectExpr(
        f"sort_array(array_except(array({key_exprs}), array(''))) AS keys",
        f"{limits.low()} AS low",
        f"{limits.high()} AS high",
    )
    subsets = [
        subset
        for size in range(len(_INGREDIENT_COLUMNS) + 1)
        for subset in combinations(range(STANDARD_SLOTS), size)
    ]
    stack_args = ", ".join(
        ", ".join(
            [f"get(keys, {index})" for index in subset]
            + ["''"] * (len(_INGREDIENT_COLUMNS) - len(subset))
        )
        for subset in subsets
    )
    itemset_counts = checkpoint(
        recipes.selectExpr(
            "*",
            f"stack({len(subsets)}, {stack_args}) AS ({', '.join(_INGREDIENT_COLUMNS)})",
        )
        .where(" AND ".join(f"{column} IS NOT NULL" for column in _INGREDIENT_COLUMNS))
        .groupBy(*_INGREDIENT_COLUMNS)
        .agg(
            *aliased_columns(
                n_dishes="count_if(size(keys) > 0)",
                n_low="count_if(low)",
                n_high="count_if(high)",
            )
        )
        .where(f"n_dishes >= {min_dishes}")
    )
    n_recipes = (
        itemset_counts.where("ingredient_a = ''")
        .selectExpr("coalesce(max(n_dishes), 1)")
        .first()[0]
    )
    frequent_itemsets = itemset_counts.where(
        f"n_dishes * {inverse_min_support} >= {n_recipes}"
    )

    # At most 3 * `inverse_min_support` single ingredients can be frequent, so they are safe to broadcast.
    item_support = frequent_itemsets.where("ingredient_b = ''").selectExpr(
        "ingredient_a", f"n_dishes / {n_recipes}"
    )
    pairings = frequent_itemsets.where("ingredient_b <> ''")
    for column in _INGREDIENT_COLUMNS:
        pairings = skew_safe_join(
            pairings,
            item_support.toDF("single", f"{column}_share").hint("broadcast"),
            {column: "single"},
        )
    expected_support = " * ".join(f"{column}_share" for column in _INGREDIENT_COLUMNS)
    return pairings.selectExpr(
        *itemset_counts.columns,
        f"n_dishes / {n_recipes} / ({expected_support}) AS lift",
    )
