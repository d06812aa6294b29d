"""Dish analysis weighted by point-of-sale data. Money is summed in whole cents, so sums are exact in any order."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.columns import aliased_columns
from platewise.functions.metrics import DEFAULT_LIMITS, Limits, margin_at
from platewise.functions.rounding import to_hundredths, mean_of_hundredths, round_exact
from platewise.functions.slots import is_slot_filled
from platewise.functions.text import normalize_text, strip_whitespace
from platewise.operators.analysis import analyze_dishes
from platewise.operators.prices import line_cost, get_venue_quotes
from platewise.scaling.checkpoints import Steps, checkpoint_if_needed, stored_copy
from platewise.scaling.joins import skew_safe_join
from platewise.scaling.ordered import apply_within_groups
from platewise.scaling.sizes import spread
from platewise.schema import DISH_KEY, STANDARD_SLOTS, slot_numbers

SALE_KEY = [*DISH_KEY, "week_start"]
UNBOOKED_REASON_SQL = """CASE WHEN venue_id IS NULL THEN 'unregistered_menu' WHEN total_cost IS NULL THEN 'unknown_dish'
    WHEN selling_price IS NULL THEN 'no_selling_price' END"""
# Explodes a row from ``collect_sales_by_dish`` back into one row per week.
EXPLODE_SALES_SQL = "inline(arrays_zip(weeks, sold)) AS (week_start, portions)"
_IS_BOOKED = f"({UNBOOKED_REASON_SQL}) IS NULL"
_VENUE_WEEK_KEY = ["venue_id", "week_start"]
_CATEGORIES = ("dog", "puzzle", "plowhorse", "star")
_SLOTS = slot_numbers(STANDARD_SLOTS)


class SalesLedger(NamedTuple):
    """The ``booked`` sales with dish metrics and ``true_cost``, and the ``unbooked`` sales with a rejection reason."""

    booked: DataFrame
    unbooked: DataFrame


def get_latest_sales(dish_sales: DataFrame) -> DataFrame:
    """Return the latest reported ``portions`` for each dish and week, treating null as 0."""
    return dish_sales.groupBy(*SALE_KEY).agg(
        *aliased_columns(portions="max_by(coalesce(portions, 0), reported_at)")
    )


def collect_sales_by_dish(dish_sales: DataFrame) -> DataFrame:
    """Collect each dish's latest sales into the arrays ``weeks`` and ``sold``, bounded by the number of weeks.

    Data joined to a dish is then shuffled once per dish rather than once per week.
    """
    grouped = get_latest_sales(spread(dish_sales, *DISH_KEY)).groupBy(*DISH_KEY)
    collected = grouped.agg(
        *aliased_columns(sales="collect_list(struct(week_start, portions))")
    )
    return collected.selectExpr(
        *DISH_KEY, "sales.week_start AS weeks", "sales.portions AS sold"
    )


def menu_engineering(
    analysis: DataFrame, dish_sales: DataFrame, popular_percent: int = 70
) -> DataFrame:
    """Classify each priced dish on a menu with sales as a ``star``, ``plowhorse``, ``puzzle`` or ``dog``.

    A dish is popular if it sells at least ``popular_percent`` percent of its menu's mean portions per dish, and
    profitable if it earns at least the menu's mean profit per portion sold. Means and categories are null for a menu
    whose net portions are zero or negative.
    """
    dish_portions = (
        get_latest_sales(dish_sales)
        .groupBy(*DISH_KEY)
        .agg(*aliased_columns(portions="sum(portions)"))
    )
    priced = analysis.where("selling_price > 0").select(
        *DISH_KEY, "dish_name", "profit", "total_cost", "co2e_kg"
    )
    dishes = priced.join(dish_portions, DISH_KEY, "left").fillna({"portions": 0})
    dishes = checkpoint_if_needed(
        skew_safe_join(
            dishes, dish_sales.select("menu_id").distinct(), ["menu_id"], "semi"
        )
    )

    measures = {"cost": "total_cost", "profit": "profit", "co2e_kg": "co2e_kg"}
    totals = dishes.groupBy("menu_id").agg(
        *aliased_columns(
            n_dishes="count(*)",
            all_portions="if(sum(portions) > 0, sum(portions), NULL)",
        ),
        *aliased_columns(
            **{
                f"all_{name}": f"sum(portions * {to_hundredths(column)})"
                for name, column in measures.items()
            }
        ),
    )
    is_popular = f"100D * portions * n_dishes >= {popular_percent}D * all_portions"
    is_profitable = f"{to_hundredths('profit')} * all_portions >= all_profit"
    return skew_safe_join(dishes, totals, ["menu_id"]).selectExpr(
        *(*DISH_KEY, "dish_name", "profit", "portions"),
        *(
            f"portions * {column} + 0D AS sold_{name}"
            for name, column in measures.items()
        ),
        "100D * portions / all_portions AS mix_pct",
        *(
            f"{mean_of_hundredths(f'all_{name}', 'all_portions')} + 0D AS weighted_{name}"
            for name in measures
        ),
        f"get(array{_CATEGORIES}, 2 * int({is_popular}) + int({is_profitable})) AS category",
    )


def book_sales(
    dish_sales: DataFrame,
    dishes: DataFrame,
    menus: DataFrame,
    prices: DataFrame,
    price_lists: DataFrame,
    factors: DataFrame | None = None,
) -> SalesLedger:
    """Join each sale to its venue and dish, and cost it using the venue's latest quotes as of the end of that week.

    Quotes take precedence even over inline recipe costs. Sales that cannot be booked get the reason
    ``unregistered_menu``, ``unknown_dish`` or ``no_selling_price``. Venues, recipes and quotes are looked up per dish
    rather than per sale, so the sales are shuffled only once.
    """
    analysis = analyze_dishes(
        dishes, prices, factors, menus, per_slot=["unit_cost"]
    ).selectExpr(
        *(*DISH_KEY, "dish_name", "selling_price", "total_cost", "co2e_kg"),
        *(
            f"if({is_slot_filled(slot)}, {strip_whitespace(f'ingredient_{slot}')}, NULL) AS key_{slot}"
            for slot in _SLOTS
        ),
        *(f"{field}_{slot}" for slot in _SLOTS for field in ("qty_g", "unit_cost")),
    )
    sold_dishes = dish_sales.groupBy(*DISH_KEY).agg(
        *aliased_columns(first_week="min(week_start)", last_week="max(week_start)")
    )
    venues = menus.select("menu_id", "venue_id")
    sold_dishes = skew_safe_join(sold_dishes, venues, ["menu_id"]).join(
        analysis, DISH_KEY, "left"
    )

    def unit_cost_sql(slot: int) -> str:
        effective_quotes = f"filter(quotes, q -> q.slot = {slot} AND week_start BETWEEN q.from_week AND q.to_week)"
        return f"coalesce(get({effective_quotes}, 0).quote, unit_cost_{slot})"

    cost = " + ".join(
        line_cost(f"qty_g_{slot}", unit_cost_sql(slot)) for slot in _SLOTS
    )
    output_columns = (
        "venue_id",
        "portions",
        "dish_name",
        "selling_price",
        "total_cost",
        "co2e_kg",
    )
    with Steps(dish_sales.sparkSession) as steps:
        sold_dishes = steps.store(sold_dishes)
        dish_quotes = _collect_effective_quotes(
            sold_dishes.where(_IS_BOOKED), get_venue_quotes(prices, price_lists)
        )
        dish_lookup = sold_dishes.join(dish_quotes.hint("merge"), DISH_KEY, "left")
        sales = get_latest_sales(spread(dish_sales, *DISH_KEY)).join(
            dish_lookup.hint("merge"), DISH_KEY, "left"
        )
        costed = sales.selectExpr("*", f"{cost} AS cost")
        sales = stored_copy(
            costed.selectExpr(
                *SALE_KEY, *output_columns, f"{round_exact('cost')} AS true_cost"
            )
        )

    # A sale with a null in its join key matches no dish, but its menu may still be registered.
    has_key = " AND ".join(f"{name} IS NOT NULL" for name in DISH_KEY)
    null_key_sales = skew_safe_join(
        sales.where(f"NOT ({has_key})").drop("venue_id"), venues, ["menu_id"]
    )
    unbooked = sales.where(f"{has_key} AND NOT ({_IS_BOOKED})").unionByName(
        null_key_sales
    )
    return SalesLedger(
        sales.where(_IS_BOOKED),
        unbooked.selectExpr(*SALE_KEY, "portions", f"{UNBOOKED_REASON_SQL} AS reason"),
    )


def weekly_trading_results(
    booked: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Aggregate portions, revenue, planned and true cost, profit and emissions per venue for each week with sales."""
    return apply_within_groups(
        booked, ["venue_id"], lambda sales, _: _aggregate_weekly_results(sales, limits)
    )


def _aggregate_weekly_results(booked: DataFrame, limits: Limits) -> DataFrame:
    weekly_totals = booked.groupBy(*_VENUE_WEEK_KEY).agg(
        *aliased_columns(
            n_portions="sum(portions)",
            revenue=_portion_weighted_sum_sql("selling_price"),
            planned_cost=_portion_weighted_sum_sql("total_cost"),
            cost=_portion_weighted_sum_sql("true_cost"),
            co2e=_portion_weighted_sum_sql("co2e_kg"),
            low_portions=f"sum(if({limits.low(margin_at('true_cost'), 'true_cost')}, portions, 0))",
            high_portions=f"sum(if({limits.high()}, portions, 0))",
        )
    )
    cent_amounts = {
        "revenue": "revenue",
        "planned_cost": "planned_cost",
        "true_cost": "cost",
        "profit": "revenue - cost",
    }
    return weekly_totals.selectExpr(
        *(*_VENUE_WEEK_KEY, "n_portions AS portions"),
        *(
            f"try_cast({amount} AS BIGINT) AS {name}_cents"
            for name, amount in cent_amounts.items()
        ),
        "if(revenue > 0, 100D * (revenue - cost) / revenue, NULL) AS true_margin_pct",
        *(
            "try_cast(co2e AS BIGINT) AS co2e_hundredths",
            "low_portions",
            "high_portions",
        ),
    )


def profit_bridge(booked: DataFrame) -> DataFrame:
    """Decompose each venue's week-over-week profit change, in cents, into five additive effects.

    Dishes with the same normalized name form one item. The price, cost, volume and mix effects cover items sold in
    both weeks; the range effect covers all others. Effects below 0.01 cents are treated as rounding noise and set to 0.
    """
    return apply_within_groups(
        booked, ["venue_id"], lambda sales, _: _compute_profit_bridge(sales)
    )


def _compute_profit_bridge(booked: DataFrame) -> DataFrame:
    sales = booked.selectExpr("*", f"{normalize_text('dish_name')} AS item")
    # Emit each sale twice: as the current side (1) of its own week's comparison and the prior side (0) of the next.
    sides = sales.selectExpr("*", "explode(array(1, 0)) AS side")
    sums = {
        "q": "sum(portions)",
        "revenue": _portion_weighted_sum_sql("selling_price"),
        "cost": _portion_weighted_sum_sql("true_cost"),
    }
    side_aggs = {
        name + side: f"coalesce({sql} FILTER (WHERE side = {side}), 0)"
        for name, sql in sums.items()
        for side in "01"
    }
    items = sides.groupBy(
        "venue_id",
        "item",
        *aliased_columns(week="date_add(week_start, 7 * (1 - side))"),
    )
    items = items.agg(*aliased_columns(sides="bit_or(shiftleft(1, side))", **side_aggs))

    def sum_continuing(expr: str) -> str:
        return f"sum(if(q0 > 0 AND q1 > 0, {expr}, 0))"

    weekly_totals = items.groupBy("venue_id", *aliased_columns(week_start="week")).agg(
        *aliased_columns(
            sides="bit_or(sides)",
            before="sum(revenue0 - cost0)",
            after="sum(revenue1 - cost1)",
            n_continuing=sum_continuing("1L"),
            price=sum_continuing("revenue1 - q1 * revenue0 / q0"),
            cost=sum_continuing("q1 * cost0 / q0 - cost1"),
            growth=f"coalesce(try_divide({sum_continuing('q1')}, {sum_continuing('q0')}), 1)",
            old_profit=sum_continuing("revenue0 - cost0"),
            new_profit=sum_continuing("revenue1 - cost1"),
            at_old_margins=sum_continuing("q1 * (revenue0 - cost0) / q0"),
        )
    )
    effects = {
        "price": "price",
        "cost": "cost",
        "volume": "(growth - 1) * old_profit",
        "mix": "at_old_margins - growth * old_profit",
        "range": "(after - new_profit) - (before - old_profit)",
    }
    return weekly_totals.where("sides = 3").selectExpr(
        *(
            *_VENUE_WEEK_KEY,
            "try_cast(before AS BIGINT) AS previous_profit_cents",
            "try_cast(after AS BIGINT) AS profit_cents",
        ),
        "n_continuing",
        *(
            f"if(abs({effect}) < 0.01D, 0D, {effect}) AS {name}_effect"
            for name, effect in effects.items()
        ),
    )


def build_quote_periods(venue_quotes: DataFrame) -> DataFrame:
    """Build validity periods for each venue's ingredient quotes, covering week starts ``from_week`` to ``to_week``.

    A week uses the latest quote uploaded strictly before it ends. Only the last quote of each day can apply, so there
    is at most one row per venue, ingredient and day.
    """
    valid_quotes = venue_quotes.where(
        "venue_id IS NOT NULL AND uploaded_at IS NOT NULL"
    )
    by_day = valid_quotes.groupBy(
        "venue_id",
        "ingredient",
        *aliased_columns(from_week="date_sub(date(uploaded_at), 6)"),
    )
    daily_quotes = by_day.agg(
        *aliased_columns(
            quote="max_by(price_per_g, struct(uploaded_at, price_list_id))"
        )
    )
    valid_to = "date_sub(lead(from_week) OVER (PARTITION BY venue_id, ingredient ORDER BY from_week), 1)"
    return daily_quotes.selectExpr(
        "*", f"coalesce({valid_to}, DATE '9999-12-31') AS to_week"
    )


def join_quotes_as_of_week_end(
    df: DataFrame, venue_quotes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the latest ``quote`` as of week end for each ``venue_id``, ``week_start`` and ``ingredient``.

    A ``left`` join also keeps rows with no quote. Input already partitioned by venue and ingredient is not reshuffled.
    """
    periods = build_quote_periods(venue_quotes).withColumnsRenamed(
        {"venue_id": "_venue_id", "ingredient": "_ingredient"}
    )
    join_condition = "venue_id = _venue_id AND ingredient = _ingredient AND week_start BETWEEN from_week AND to_week"
    return df.join(periods.hint("merge"), F.expr(join_condition), how).select(
        *df.columns, "quote"
    )


def _portion_weighted_sum_sql(amount: str) -> str:
    return f"sum(portions * {to_hundredths(amount)})"


def _collect_effective_quotes(
    sold_dishes: DataFrame, venue_quotes: DataFrame
) -> DataFrame:
    """Collect the slot ``quotes`` valid between each dish's first and last sales week, omitting dishes with none."""
    stack_args = ", ".join(f"{slot}, key_{slot}" for slot in _SLOTS)
    lines = sold_dishes.selectExpr(
        "*", f"stack({len(_SLOTS)}, {stack_args}) AS (slot, ingredient)"
    ).where("ingredient IS NOT NULL")
    quoted_lines = skew_safe_join(
        lines, build_quote_periods(venue_quotes), ["venue_id", "ingredient"], "inner"
    )
    effective_quotes = quoted_lines.where(
        "from_week <= last_week AND to_week >= first_week"
    ).groupBy(*DISH_KEY)
    return effective_quotes.agg(
        *aliased_columns(quotes="collect_list(struct(slot, from_week, to_week, quote))")
    )
