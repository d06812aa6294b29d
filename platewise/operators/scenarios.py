"""What-if analysis with alternative prices, carbon factors, slots or thresholds.

Each scenario computes a dish's baseline and alternative results in a single pass over its lines.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from platewise.functions.columns import double, aliased_columns
from platewise.functions.metrics import DEFAULT_LIMITS, Limits, margin_at, profit_at
from platewise.functions.rounding import to_hundredths
from platewise.functions.slots import is_slot_filled, slot_count, slot_sum
from platewise.functions.text import strip_whitespace
from platewise.operators.analysis import (
    analyze_dishes,
    build_costed_slots,
    dish_flags,
    dish_margin,
    dish_profit,
    aggregate_dish_totals,
    round_measures,
    join_input_columns,
)
from platewise.operators.factors import with_carbon_factor
from platewise.operators.price_trends import get_latest_quotes
from platewise.operators.prices import (
    latest_prices,
    compute_market_prices,
    get_venue_quotes,
)
from platewise.operators.recipes import conform_dishes
from platewise.operators.revisions import get_latest_menus
from platewise.scaling.joins import skew_safe_join
from platewise.schema import DISH_KEY, STANDARD_SLOTS, STORED_SLOTS, slot_numbers


def builtin_factor_footprint(
    dishes: DataFrame, factors: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Compare each dish's footprint under the supplied and built-in carbon factors."""
    builtin_lines = build_costed_slots(dishes).withColumnsRenamed(
        {"line_co2e_kg": "builtin_line", "has_factor": "is_builtin"}
    )
    lines = with_carbon_factor(builtin_lines.drop("co2e_per_kg"), factors)
    totals = aggregate_dish_totals(
        lines,
        builtin_co2e_kg=slot_sum("builtin_line"),
        n_builtin_slots=slot_count("is_builtin"),
    )
    return round_measures(totals, ["builtin_co2e_kg"]).selectExpr(
        *DISH_KEY,
        "co2e_kg",
        "builtin_co2e_kg",
        "n_builtin_slots",
        f"{limits.high()} <> {limits.high('builtin_co2e_kg')} AS flag_differs",
    )


def analyze_with_shared_prices(
    dishes: DataFrame, prices: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Cost every dish against a single price list merged from all price sheets."""
    totals = aggregate_dish_totals(
        build_costed_slots(dishes, prices),
        n_unpriced=slot_count("counted AND unit_cost IS NULL"),
    )
    return dish_profit(dish_margin(totals)).selectExpr(
        *DISH_KEY,
        "total_cost",
        "margin_pct",
        "profit",
        f"{limits.low()} AS low",
        "n_unpriced",
    )


def four_slot_analysis(
    dishes: DataFrame,
    prices: DataFrame | None = None,
    factors: DataFrame | None = None,
    menus: DataFrame | None = None,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Analyze dishes that have a fourth ingredient, marking the warnings that appear only when it is included."""
    four_slot_dishes = conform_dishes(dishes, STORED_SLOTS).where(
        is_slot_filled(STORED_SLOTS)
    )
    totals = aggregate_dish_totals(
        build_costed_slots(four_slot_dishes, prices, factors, menus, STORED_SLOTS),
        STORED_SLOTS,
        old_cost=slot_sum("line_cost"),
        old_co2e_kg=slot_sum("line_co2e_kg"),
    )
    metrics = dish_flags(
        dish_profit(dish_margin(round_measures(totals, ["old_cost", "old_co2e_kg"]))),
        limits,
    )
    return metrics.selectExpr(
        *DISH_KEY,
        "co2e_kg",
        "total_cost",
        "margin_pct",
        "profit",
        "flag",
        f"{limits.low()} AND NOT {limits.low(margin_at('old_cost'), 'old_cost')} AS newly_low",
        f"{limits.high()} AND NOT {limits.high('old_co2e_kg')} AS newly_high",
    )


def hidden_loss_dishes(
    dishes: DataFrame,
    prices: DataFrame,
    menus: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return dishes that meet the margin threshold only because some ingredients were not costed.

    The full cost includes the fourth slot and imputes missing unit costs with the median market price.
    """
    lines = skew_safe_join(
        build_costed_slots(dishes, prices, menus=menus, slots=STORED_SLOTS),
        compute_market_prices(latest_prices(prices)),
        {"ingredient_key": "ingredient"},
    )
    totals = aggregate_dish_totals(
        lines,
        full_cost=slot_sum("qty_g * coalesce(unit_cost, median_price)", STORED_SLOTS),
        n_filled=slot_count("unit_cost IS NULL AND median_price IS NOT NULL"),
    )
    recosted = dish_margin(round_measures(totals, ["full_cost"])).selectExpr(
        "*",
        f"{margin_at('full_cost')} AS full_margin_pct",
        f"{profit_at('full_cost')} AS full_profit",
    )
    hidden_losses = recosted.where(
        f"selling_price > 0 AND NOT {limits.low()} AND {limits.low('full_margin_pct', 'full_cost')}"
    )
    return join_input_columns(
        hidden_losses, dishes.selectExpr(*DISH_KEY, "dish_name")
    ).selectExpr(
        *DISH_KEY,
        "dish_name",
        "total_cost",
        "margin_pct",
        "full_cost",
        "full_margin_pct",
        "full_profit",
        "n_filled",
    )


def margin_after_price_creep(
    dishes: DataFrame,
    prices: DataFrame,
    menus: DataFrame,
    price_lists: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Recost each dish on a current menu at its venue's latest quotes, which also override inline costs."""
    latest_menus = get_latest_menus(menus).selectExpr(
        "menu_id", "venue_id", "price_list_id"
    )
    lines = build_costed_slots(
        skew_safe_join(dishes, latest_menus, ["menu_id"], "inner"),
        prices,
        keep=["venue_id", "price_list_id"],
    )
    latest_quotes = get_latest_quotes(get_venue_quotes(prices, price_lists))
    lines = skew_safe_join(
        lines, latest_quotes, {"venue_id": "venue_id", "ingredient_key": "ingredient"}
    )
    totals = aggregate_dish_totals(
        lines,
        venue_id="max(venue_id)",
        new_cost=slot_sum("qty_g * coalesce(newest_price, unit_cost)"),
        n_repriced=slot_count("newest_price IS NOT NULL"),
    )
    return dish_margin(round_measures(totals, ["new_cost"])).selectExpr(
        *DISH_KEY,
        "venue_id",
        "total_cost",
        "margin_pct",
        "new_cost",
        f"{margin_at('new_cost')} AS new_margin_pct",
        "n_repriced",
        f"{limits.low('new_margin_pct', 'new_cost')} AND NOT {limits.low()} AS newly_low",
    )


def price_shock_exposure(
    dishes: DataFrame,
    prices: DataFrame | None = None,
    menus: DataFrame | None = None,
    price_multiplier: float = 1.2,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Count dishes that become low-margin or loss-making when ``price_multiplier`` is applied to each ingredient alone."""
    slots = slot_numbers(STANDARD_SLOTS)
    key_exprs = {
        f"key_{slot}": f"if(unit_cost_{slot} IS NULL, NULL, {strip_whitespace(f'ingredient_{slot}')})"
        for slot in slots
    }
    priced_dishes = analyze_dishes(
        dishes, prices, menus=menus, per_slot=["unit_cost"]
    ).select("*", *aliased_columns(**key_exprs))
    new_cost_sql = " + ".join(
        f"coalesce(qty_g_{slot} * (unit_cost_{slot} * if(key_{slot} = ingredient_key, {double(price_multiplier)}, 1D)), 0D)"
        for slot in slots
    )
    shocks = (
        priced_dishes.selectExpr(
            "*",
            f"explode(array_distinct(array({', '.join(key_exprs)}))) AS ingredient_key",
        )
        .where("ingredient_key IS NOT NULL")
        .selectExpr("*", f"{new_cost_sql} AS new_cost")
    )
    outcomes = round_measures(shocks, ["new_cost"]).selectExpr(
        "*",
        f"{limits.low(margin_at('new_cost'), 'new_cost')} AND NOT {limits.low()} AS newly_low",
    )
    return outcomes.groupBy("ingredient_key").agg(
        *aliased_columns(
            n_dishes="count(*)",
            added_cents=f"try_cast(sum({to_hundredths('new_cost')} - {to_hundredths('total_cost')}) AS BIGINT)",
            n_newly_low="count_if(newly_low)",
            n_menus_hit="count(DISTINCT if(newly_low, menu_id, NULL))",
            n_newly_loss=f"count_if(profit >= 0 AND {profit_at('new_cost')} < 0)",
        )
    )


def threshold_sweep(
    analysis: DataFrame,
    min_margins: Sequence[int] = range(40, 81, 5),
    max_co2es: Sequence[int] = range(1, 7),
) -> DataFrame:
    """Count the dishes and menus that each pair of margin and CO2e thresholds would flag.

    Dishes are bucketed into bands by how many margin and CO2e thresholds they violate, and each menu takes
    the maximum over its dishes. Only the small table of band counts is expanded across the threshold grid.
    """
    margin_limits = sorted(set(min_margins), reverse=True)
    co2e_limits = sorted(set(max_co2es))
    menu_band_counts = analysis.groupBy(
        "menu_id",
        *aliased_columns(
            low_band=" + ".join(
                f"int({Limits(min_margin=limit).low()})" for limit in margin_limits
            ),
            high_band=" + ".join(
                f"int({Limits(max_co2e=limit).high()})" for limit in co2e_limits
            ),
        ),
    ).agg(*aliased_columns(n_dishes="count(*)"))

    # The collected list is bounded: each menu has at most one row per pair of bands.
    menu_summaries = menu_band_counts.groupBy("menu_id").agg(
        *aliased_columns(
            of_dishes="collect_list(struct(low_band, high_band, n_dishes, 0L AS n_menus))",
            of_menu="struct(max(low_band) AS low_band, max(high_band) AS high_band, 0L AS n_dishes, 1L AS n_menus)",
        )
    )
    # Add a zero-count row so that empty input still produces the full grid.
    empty_band = analysis.sparkSession.sql("SELECT 0, 0, 0L, 0L")
    band_counts = (
        menu_summaries.selectExpr("inline(array_append(of_dishes, of_menu))")
        .union(empty_band)
        .groupBy("low_band", "high_band")
        .agg(*aliased_columns(n_dishes="sum(n_dishes)", n_menus="sum(n_menus)"))
    )
    grid = (
        band_counts.selectExpr(
            "*",
            f"posexplode({_bigint_array_sql(margin_limits)}) AS (margin_no, min_margin)",
        )
        .selectExpr(
            "*", f"posexplode({_bigint_array_sql(co2e_limits)}) AS (co2e_no, max_co2e)"
        )
        .selectExpr("*", "low_band > margin_no AS low", "high_band > co2e_no AS high")
    )
    return grid.groupBy("min_margin", "max_co2e").agg(
        *aliased_columns(
            n_low="sum(if(low, n_dishes, 0))",
            n_high="sum(if(high, n_dishes, 0))",
            n_both="sum(if(low AND high, n_dishes, 0))",
            n_either="sum(if(low OR high, n_dishes, 0))",
            n_menus_flagged="sum(if(low OR high, n_menus, 0))",
        )
    )


def _bigint_array_sql(numbers: Sequence[int]) -> str:
    return "array(" + ", ".join(f"{number:d}L" for number in numbers) + ")"
