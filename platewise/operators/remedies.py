"""Recommendations for flagged dishes: reduce an ingredient, raise the price, remove the dish or substitute it."""

from fractions import Fraction

from pyspark.sql import DataFrame

from platewise.functions.columns import double, aliased_columns
from platewise.functions.metrics import DEFAULT_LIMITS, Limits
from platewise.functions.rounding import to_hundredths
from platewise.functions.slots import select_slot_column
from platewise.functions.text import strip_whitespace
from platewise.operators.analysis import analyze_dishes, explode_dish_warnings
from platewise.scaling.checkpoints import checkpoint_if_needed
from platewise.scaling.joins import skew_safe_join
from platewise.scaling.ordered import (
    group_sum,
    last_non_null,
    preceding_max,
    build_ordered_groups,
    lag,
    row_number,
    running_min,
    running_sum,
)
from platewise.schema import DISH_KEY, STANDARD_SLOTS, slot_numbers


def flagged_dish_drivers(
    dishes: DataFrame,
    prices: DataFrame | None = None,
    factors: DataFrame | None = None,
    menus: DataFrame | None = None,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return each warning's top contributing recipe line and the grams to remove from it to meet the limit."""
    slot_fields = ["unit_cost", "line_cost", "co2e_per_kg", "line_co2e_kg"]
    analysis = analyze_dishes(
        dishes, prices, factors, menus, limits, per_slot=slot_fields
    )
    warnings = explode_dish_warnings(analysis, limits).where(
        "reason = 'high_co2e' OR total_cost > 0"
    )

    amounts = ", ".join(
        f"if(on_cost, line_cost_{slot}, line_co2e_kg_{slot})"
        for slot in slot_numbers(STANDARD_SLOTS)
    )
    top_contributors = warnings.selectExpr(
        "*",
        "reason = 'low_margin' AS on_cost",
        f"array({amounts}) AS amounts",
        "array_max(amounts) AS amount",
        "array_position(amounts, amount) AS slot",
        f"{select_slot_column('ingredient')} AS ingredient",
    )
    allowed_cost = f"{double((100 - limits.min_margin) / 100)} * selling_price"
    return top_contributors.selectExpr(
        *DISH_KEY,
        "reason",
        "slot",
        f"{strip_whitespace('ingredient')} AS ingredient_key",
        f"{select_slot_column('qty_g')} AS qty_g",
        "100D * amount / if(on_cost, total_cost, co2e_kg) AS share_pct",
        f"""if(on_cost,
            (total_cost - {allowed_cost}) / {select_slot_column("unit_cost")},
            (co2e_kg - {double(limits.max_co2e)}) / {select_slot_column("co2e_per_kg")} * 1000D) AS cut_g""",
    )


def target_selling_prices(
    analysis: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute the lowest whole-cent price at which each low-margin or unpriced dish meets the minimum margin."""
    if limits.min_margin >= 100:
        raise ValueError("No price gives a dish with a cost a margin of 100% or more.")
    numerator, denominator = (
        100 / (100 - Fraction(str(limits.min_margin)))
    ).as_integer_ratio()
    scaled_cost = f"{to_hundredths('total_cost')} * {numerator}"
    return analysis.where(
        f"total_cost > 0 AND (selling_price IS NULL OR {limits.low()})"
    ).selectExpr(
        *DISH_KEY,
        "dish_name",
        "selling_price",
        "total_cost",
        f"({scaled_cost} + pmod(-{scaled_cost}, {denominator})) / {denominator} / 100D AS target_price",
        "target_price - selling_price AS increase",
        "if(selling_price > 0, increase / selling_price * 100D, NULL) AS increase_pct",
    )


def _select_carbon_candidates(analysis: DataFrame) -> DataFrame:
    return analysis.where("profit IS NOT NULL AND co2e_kg > 0").selectExpr(
        *DISH_KEY, "dish_name", "profit", "co2e_kg"
    )


def profit_carbon_frontier(analysis: DataFrame) -> DataFrame:
    """Return each menu's Pareto frontier of profit and emissions, numbered by ``step`` from the lowest emissions.

    With dishes sorted by ascending emissions, a new step starts whenever profit exceeds its running maximum.
    """
    candidates = _select_carbon_candidates(analysis)
    is_new_max = "coalesce(profit > best_before, true)"
    steps = (
        build_ordered_groups(
            candidates, ["menu_id"], ["co2e_kg", "profit DESC", "row_no"]
        )
        .add(best_before=preceding_max("profit"))
        .where("best_before IS NULL OR profit >= best_before")
        .add(
            step=running_sum(f"bigint({is_new_max})"),
            step_co2e_kg=last_non_null(f"if({is_new_max}, co2e_kg, NULL)"),
        )
    )
    return (
        steps.rows()
        .where("co2e_kg = step_co2e_kg")
        .selectExpr(*candidates.columns, "step")
    )


def carbon_cut_list(
    analysis: DataFrame, reduction: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Select dishes to remove, lowest profit per kg CO2e first, until a menu's emissions fall by ``reduction``."""
    candidates = _select_carbon_candidates(analysis).selectExpr(
        "*",
        f"{to_hundredths('profit')} AS cents",
        f"{to_hundredths('co2e_kg')} AS weight",
        "cents / weight AS yield",
    )
    running_totals = build_ordered_groups(
        candidates, ["menu_id"], ["yield", "row_no"]
    ).add(
        position=row_number(),
        saved=running_sum("weight"),
        lost=running_sum("cents"),
        menu_weight=group_sum("weight"),
    )
    to_remove = running_totals.rows().where(
        f"(saved - weight) * {reduction.denominator} < menu_weight * {reduction.numerator}"
    )
    return to_remove.selectExpr(
        *DISH_KEY,
        "position",
        "dish_name",
        "profit",
        "co2e_kg",
        "saved / 100D AS co2e_saved_kg",
        "lost / 100D AS profit_lost",
    )


def lower_carbon_alternatives(
    analysis: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """For each high-carbon dish, find the lowest-carbon dish on its menu with no higher price and no lower profit.

    A self-join would be quadratic in menu size. Instead, the price condition is decomposed into the
    ranges of a binary indexed (Fenwick) tree, with each dish in O(log n) ranges. Within a range, the
    profit condition reduces to a running minimum.
    """
    is_candidate = "co2e_kg > 0 AND profit IS NOT NULL"
    dishes = checkpoint_if_needed(
        analysis.where(f"{limits.high()} OR {is_candidate}").selectExpr(
            *DISH_KEY,
            "dish_name",
            "selling_price",
            "profit",
            "co2e_kg",
            f"{limits.high()} AS high",
        )
    )
    # The rank is a running count of the distinct prices of high-carbon dishes, so an alternative
    # meets the price condition if and only if its rank is lower.
    priced = dishes.where("profit IS NOT NULL").drop("dish_name")
    rank_increment = "bigint(high AND NOT before <=> struct(selling_price, high))"
    ranked = (
        build_ordered_groups(priced, ["menu_id"], ["selling_price", "high", "row_no"])
        .add(before=lag("struct(selling_price, high)"))
        .add(price_rank=running_sum(rank_increment), top_rank=group_sum(rank_increment))
        .rows()
    )
    # The most significant bit in which two ranks differ is set in the higher rank.
    # That bit and the bits above it identify a range.
    ranges = (
        checkpoint_if_needed(
            ranked.where("top_rank > 0").drop("before", "selling_price")
        )
        .selectExpr("*", "explode(sequence(0, length(bin(top_rank)) - 1)) AS bit")
        .selectExpr(
            "*", "shiftleft(shiftright(price_rank, bit) | 1, bit) AS price_range"
        )
        .where("(bit_get(price_rank, bit) = 1) = high AND price_range <= top_rank")
        .selectExpr(*DISH_KEY, "price_range", "profit", "co2e_kg", "high")
    )
    by_profit = build_ordered_groups(
        ranges, ["menu_id", "price_range"], ["profit DESC", "high", "row_no"]
    )
    range_matches = by_profit.add(
        offer=running_min("if(high, NULL, struct(co2e_kg, row_no))")
    ).where("high AND offer IS NOT NULL")
    best_matches = (
        range_matches.rows()
        .groupBy(*DISH_KEY)
        .agg(*aliased_columns(alt_row_no="min(offer).row_no"))
    )

    alternatives = dishes.where("NOT high").selectExpr(
        *DISH_KEY,
        "dish_name AS alt_dish_name",
        "co2e_kg AS alt_co2e_kg",
        "profit AS alt_profit",
    )
    enriched_matches = skew_safe_join(
        best_matches, alternatives, {"menu_id": "menu_id", "alt_row_no": "row_no"}
    )
    return (
        dishes.where("high")
        .selectExpr(*DISH_KEY, "co2e_kg")
        .join(enriched_matches, DISH_KEY, "left")
    )
