"""Per-dish cost, carbon footprint, margin, profit and warning flags.

Footprints and recipe-level costs are computed directly on the dish row. Only slots that need a list
price are unpivoted, so the price table is joined once regardless of the number of slots, and nothing is
grouped by menu. Analyses that compare other prices line by line use ``build_costed_slots`` instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.columns import aliased_columns, quoted
from platewise.functions.metrics import DEFAULT_LIMITS, Limits, margin_at, profit_at
from platewise.functions.rounding import round_exact, round_scaled
from platewise.functions.slots import is_slot_filled, slot_sum, slot_value
from platewise.functions.text import strip_whitespace
from platewise.operators.factors import (
    factor_or_zero_sql,
    line_co2e_sql,
    with_carbon_factor,
    lookup_factor,
)
from platewise.operators.prices import (
    line_cost,
    filter_prices_for_menus,
    with_list_price,
    with_price_list,
    with_unit_cost,
)
from platewise.operators.recipes import (
    conform_dishes,
    deduplicate_recipes,
    ingredient_keys,
    explode_slots,
    valid_lines,
)
from platewise.scaling.joins import rows_for
from platewise.schema import (
    DISH_KEY,
    RESULT_COLUMNS,
    STANDARD_SLOTS,
    dish_columns,
    slot_numbers,
)

SUMMARY_COLUMNS = [
    "dish_name",
    "selling_price",
    "total_cost",
    "margin_pct",
    "co2e_kg",
    "flag",
]
ROUNDING_MODES = {"exact": round_exact, "scaled": round_scaled}


def analyze_dishes(
    dishes: DataFrame,
    prices: DataFrame | None = None,
    factors: DataFrame | None = None,
    menus: DataFrame | None = None,
    limits: Limits = DEFAULT_LIMITS,
    slots: int = STANDARD_SLOTS,
    per_slot: Sequence[str] = (),
) -> DataFrame:
    """Return one row per dish, with all input columns followed by the six result columns.

    ``menus`` maps each menu to its price list in ``prices``. Without ``menus``, all menus share one merged
    list; without ``prices``, only costs entered in the recipes are used. ``factors`` defaults to the
    built-in emission factors. ``per_slot`` lists numeric columns of ``costed_lines`` to append for each
    slot, e.g. ``unit_cost_1``.
    """
    dishes = conform_dishes(
        dishes.drop(*set(RESULT_COLUMNS) & set(dishes.columns)), slots
    )
    input_columns = [quoted(name) for name in dishes.columns]
    enriched = dishes
    for slot in slot_numbers(slots):
        enriched = lookup_factor(
            enriched, strip_whitespace(f"ingredient_{slot}"), f"_factor_{slot}", factors
        )
    qty_exprs = [
        f"if({is_slot_filled(slot)}, qty_g_{slot}, NULL) AS _grams_{slot}"
        for slot in slot_numbers(slots)
    ]
    # Repartition first: also deduplicating before the shuffle would sort all rows twice and add a flag per column.
    enriched = (
        enriched.selectExpr("*", *qty_exprs)
        .repartition(*DISH_KEY)
        .dropDuplicates(DISH_KEY)
    )
    if prices is not None:
        # Both sides are already partitioned by dish key, so a broadcast join has no benefit.
        enriched = enriched.join(
            _lookup_list_prices_by_slot(dishes, prices, menus, slots).hint("merge"),
            DISH_KEY,
            "left",
        )

    line_exprs = {
        slot: _build_line_cost_exprs(slot, prices is not None)
        for slot in slot_numbers(slots)
    }
    per_slot_exprs = {
        f"{name}_{slot}": f"if(_grams_{slot} IS NULL, NULL, {line[name]})"
        for name in per_slot
        for slot, line in line_exprs.items()
    }
    totals = enriched.selectExpr(
        *input_columns,
        f"{' + '.join(line['line_co2e_kg'] for line in line_exprs.values())} AS co2e_kg",
        f"{' + '.join(line['line_cost'] for line in line_exprs.values())} AS total_cost",
        *(f"{expr} AS {name}" for name, expr in per_slot_exprs.items()),
    )
    totals = round_measures(totals, ["co2e_kg", "total_cost"])
    results = dish_flags(co2e_per_profit(dish_profit(dish_margin(totals))), limits)
    return results.selectExpr(*input_columns, *RESULT_COLUMNS, *per_slot_exprs)


def _lookup_list_prices_by_slot(
    dishes: DataFrame, prices: DataFrame, menus: DataFrame | None, slots: int
) -> DataFrame:
    """Look up list prices for the uncosted slots of conformed dishes and pivot them to ``_list_price_<slot>``.

    Dishes that use no list price are omitted.
    """
    recipes = dishes.select(*DISH_KEY, *dish_columns(slots))
    uncosted_lines = ingredient_keys(
        valid_lines(explode_slots(recipes, slots)).where("cost_per_g IS NULL")
    )
    if menus is not None:
        uncosted_lines = with_price_list(uncosted_lines, menus).where(
            "price_list_id IS NOT NULL"
        )
    pivot_aggs = {
        f"_list_price_{slot}": slot_value("list_price", slot)
        for slot in slot_numbers(slots)
    }
    return (
        with_list_price(uncosted_lines, prices, "inner")
        .groupBy(*DISH_KEY)
        .agg(*aliased_columns(**pivot_aggs))
    )


def _build_line_cost_exprs(slot: int, has_prices: bool) -> dict[str, str]:
    """Return SQL expressions for the numeric columns of ``costed_lines``, for one slot of a dish row."""
    grams = f"_grams_{slot}"
    factor = factor_or_zero_sql(f"_factor_{slot}")
    list_price = f"_list_price_{slot}" if has_prices else "NULL"
    unit_cost = f"coalesce(cost_per_g_{slot}, {list_price})"
    return {
        "co2e_per_kg": factor,
        "line_co2e_kg": line_co2e_sql(grams, factor),
        "unit_cost": unit_cost,
        "line_cost": line_cost(grams, unit_cost),
    }


def analyze_selected_menus(
    dishes: DataFrame,
    prices: DataFrame | None,
    factors: DataFrame | None,
    menus: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Run ``analyze_dishes`` on the given menus only, filtering out other dishes and prices at read time."""
    selected_dishes = rows_for(dishes, menus, ["menu_id"])
    return analyze_dishes(
        selected_dishes, filter_prices_for_menus(menus, prices), factors, menus, limits
    )


def build_costed_slots(
    dishes: DataFrame,
    prices: DataFrame | None = None,
    factors: DataFrame | None = None,
    menus: DataFrame | None = None,
    slots: int = STANDARD_SLOTS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build costed lines for ``aggregate_dish_totals``, passing through the extra dish columns in ``keep``.

    Duplicate records are not removed. So that dishes without a recipe still get totals, an invalid
    first slot is kept as a line with ``counted`` set to false and no key, cost or footprint.
    """
    dishes = conform_dishes(dishes, slots).selectExpr(
        *DISH_KEY, *dish_columns(slots), *keep
    )
    lines = explode_slots(
        _attach_price_list_id(dishes, prices, menus), slots
    ).selectExpr(
        "* EXCEPT (qty_g, cost_per_g)",
        "ingredient IS NOT NULL AND qty_g IS NOT NULL AS counted",
        f"if(counted, {strip_whitespace('ingredient')}, NULL) AS ingredient_key",
        "if(counted, qty_g, NULL) AS qty_g",
        "if(counted, cost_per_g, NULL) AS cost_per_g",
    )
    return with_carbon_factor(
        with_unit_cost(lines.where("counted OR slot = 1"), prices), factors
    )


def costed_lines(
    dishes: DataFrame,
    prices: DataFrame | None = None,
    factors: DataFrame | None = None,
    menus: DataFrame | None = None,
    slots: int = STANDARD_SLOTS,
) -> DataFrame:
    """Return the valid, deduplicated recipe lines with their emission factor, unit cost and the source of each."""
    lines = explode_slots(
        _attach_price_list_id(deduplicate_recipes(dishes, slots), prices, menus), slots
    )
    return with_carbon_factor(
        with_unit_cost(ingredient_keys(valid_lines(lines)), prices), factors
    )


def _attach_price_list_id(
    dishes: DataFrame, prices: DataFrame | None, menus: DataFrame | None
) -> DataFrame:
    return dishes if prices is None or menus is None else with_price_list(dishes, menus)


def aggregate_dish_totals(
    lines: DataFrame, slots: int = STANDARD_SLOTS, **extra_aggs: str
) -> DataFrame:
    """Aggregate lines per dish into ``selling_price``, rounded ``co2e_kg`` and ``total_cost``, and any ``extra_aggs``."""
    totals = lines.groupBy(*DISH_KEY).agg(
        *aliased_columns(
            selling_price="max(selling_price)",
            co2e_kg=slot_sum("line_co2e_kg", slots),
            total_cost=slot_sum("line_cost", slots),
            **extra_aggs,
        )
    )
    return round_measures(totals, ["co2e_kg", "total_cost"])


def join_input_columns(totals: DataFrame, dishes: DataFrame) -> DataFrame:
    """Join the remaining dish columns onto the ``aggregate_dish_totals`` output, keeping them out of the price join.

    Both sides are already partitioned by dish key, so a broadcast join has no benefit. Spark
    eliminates the join when none of these columns is used.
    """
    return totals.join(
        dishes.drop("selling_price").dropDuplicates(DISH_KEY).hint("merge"),
        DISH_KEY,
        "left",
    )


def dish_co2e(lines: DataFrame, slots: int = STANDARD_SLOTS) -> DataFrame:
    """Compute ``co2e_kg`` per dish from lines with emission factors attached."""
    totals = lines.groupBy(*DISH_KEY).agg(
        *aliased_columns(co2e_kg=slot_sum("line_co2e_kg", slots))
    )
    return round_measures(totals, ["co2e_kg"])


def dish_cost(lines: DataFrame, slots: int = STANDARD_SLOTS) -> DataFrame:
    """Compute ``total_cost`` per dish from lines with unit costs attached. Unpriced lines count as zero."""
    totals = lines.groupBy(*DISH_KEY).agg(
        *aliased_columns(total_cost=slot_sum("line_cost", slots))
    )
    return round_measures(totals, ["total_cost"])


def round_measures(
    df: DataFrame, columns: Sequence[str], mode: str = "exact"
) -> DataFrame:
    """Round columns to two decimal places in ``exact`` mode (used for totals) or ``scaled`` mode (used for ratios)."""
    return df.withColumns(
        {name: F.expr(ROUNDING_MODES[mode](quoted(name))) for name in columns}
    )


def dish_margin(totals: DataFrame) -> DataFrame:
    """Append ``margin_pct``."""
    return totals.selectExpr("*", f"{margin_at('total_cost')} AS margin_pct")


def dish_profit(totals: DataFrame) -> DataFrame:
    """Append ``profit`` per portion."""
    return totals.selectExpr("*", f"{profit_at('total_cost')} AS profit")


def co2e_per_profit(totals: DataFrame) -> DataFrame:
    """Append kilograms of CO2e per euro of profit: negative for a loss, null at break-even."""
    return totals.selectExpr(
        "*", f"{round_scaled('try_divide(co2e_kg, profit)')} AS co2e_per_profit"
    )


def dish_flags(metrics: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Append ``flag``, which holds the dish's warning labels."""
    return metrics.selectExpr("*", f"{limits.flag()} AS flag")


def dish_summary(analysis: DataFrame) -> DataFrame:
    """Select the name, price, cost, margin, footprint and flag of each dish."""
    return analysis.selectExpr(*DISH_KEY, *SUMMARY_COLUMNS)


def low_margin_dishes(
    analysis: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return dishes whose margin is below the threshold, or that have a cost but a zero selling price."""
    return analysis.where(limits.low())


def high_co2e_dishes(analysis: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Return dishes whose footprint is above the threshold."""
    return analysis.where(limits.high())


def explode_dish_warnings(
    analysis: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return one row per dish and warning, with ``reason`` set to ``low_margin`` or ``high_co2e``."""
    candidates = analysis.selectExpr(
        "*", "explode(array('low_margin', 'high_co2e')) AS reason"
    )
    return candidates.where(
        f"if(reason = 'low_margin', {limits.low()}, {limits.high()})"
    )
