"""Single-ingredient swaps that clear a dish's warnings, using substitutes observed in the same context.

A line's context is the set of other ingredients in its dish. Dishes are joined on context rather than compared
pairwise, and each context has at most one row per ingredient with a carbon factor.

A line has hundreds of candidate swaps, so they are never shuffled or materialized. Each line is evaluated against its
price list, and the ingredients that would clear the warnings are encoded in a bitmap, which is then joined on context.
"""

from pyspark.sql import DataFrame

from platewise.functions.columns import aliased_columns
from platewise.functions.metrics import DEFAULT_LIMITS, Limits
from platewise.functions.slots import select_slot_column
from platewise.functions.text import strip_whitespace
from platewise.operators.analysis import analyze_dishes, dish_margin, round_measures
from platewise.operators.factors import factor_or_zero_sql, line_co2e_sql, lookup_factor
from platewise.operators.prices import latest_prices, line_cost, with_price_list
from platewise.operators.recipes import conform_dishes
from platewise.scaling.checkpoints import Steps, stored_copy
from platewise.scaling.joins import skew_safe_join, tiled_join
from platewise.scaling.ordered import with_row_number
from platewise.schema import DISH_KEY, STANDARD_SLOTS, slot_numbers

_SLOTS = slot_numbers(STANDARD_SLOTS)
_KEY_COLUMNS = [f"key_{slot}" for slot in _SLOTS]
_LINE_KEY_EXPRS = [
    f"if(qty_g_{n} > 0, nullif({strip_whitespace(f'ingredient_{n}')}, ''), NULL) AS key_{n}"
    for n in _SLOTS
]
_DISHES_PER_TILE = 1024

# Bitmap position of an ingredient, derived from key_no. Each row holds one page of 64-bit words.
_WORDS_PER_PAGE = 16
_PAGE = f"key_no DIV {64 * _WORDS_PER_PAGE}"
_WORD = f"int(key_no DIV 64 % {_WORDS_PER_PAGE})"
_BIT = "int(key_no % 64)"

# Pack the ranking criteria into one integer so that min() finds the best swap without a sort.
_PACK_RANK_SQL = "shiftleft(-support, 32) + shiftleft(slot, 30) + key_no"
_UNPACK_RANK_EXPRS = (
    "-shiftright(rank, 32) AS support",
    "shiftright(rank, 30) & 3 AS slot",
    f"rank & {2**30 - 1} AS key_no",
)


def compute_substitute_support(dishes: DataFrame, menus: DataFrame) -> DataFrame:
    """Compute ``support``: the number of venues that have ever used each ``ingredient_key`` in each ``context``."""
    recipes = conform_dishes(dishes).selectExpr("menu_id", *_LINE_KEY_EXPRS)
    lines = _with_context(
        _explode_ingredient_lines(
            skew_safe_join(
                recipes, menus.select("menu_id", "venue_id"), ["menu_id"], "inner"
            )
        )
    )
    return lines.groupBy("context", "ingredient_key").agg(
        *aliased_columns(support="count(DISTINCT venue_id)")
    )


def recipe_swaps(
    dishes: DataFrame,
    prices: DataFrame,
    factors: DataFrame | None,
    menus: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return each flagged dish with the number of swaps that clear its flags, plus the best swap and its metrics.

    The substitute keeps the original quantity. It must not already be in the dish, and must have support in the line's
    context, a carbon factor and a positive price in the menu's price list. Swaps are ranked by support descending,
    then by slot and name ascending. The swap columns are null for dishes with no valid swap.
    """
    analysis = analyze_dishes(
        dishes, prices, factors, menus, limits, per_slot=["line_cost", "line_co2e_kg"]
    )
    recipe_columns = [
        f"{field}_{slot}"
        for slot in _SLOTS
        for field in ("qty_g", "line_cost", "line_co2e_kg")
    ]
    flagged = analysis.where("flag <> ''").selectExpr(
        *DISH_KEY, "selling_price", *recipe_columns, *_LINE_KEY_EXPRS
    )
    flagged = stored_copy(
        with_price_list(flagged, menus).selectExpr(
            "*", "monotonically_increasing_id() AS dish_no"
        )
    )
    with Steps(dishes.sparkSession) as steps:
        priced = latest_prices(prices).where("price_per_g > 0")
        priced = priced.selectExpr(
            "price_list_id", "ingredient AS new_key", "price_per_g"
        )
        priced = steps.store(
            lookup_factor(priced, "new_key", "factor", factors).where(
                "factor IS NOT NULL"
            )
        )
        ingredient_index = priced.selectExpr("0 AS everything", "new_key").distinct()
        ingredient_index = steps.store(
            with_row_number(
                ingredient_index, ["everything"], ["new_key"], "key_no"
            ).drop("everything")
        )
        candidates = stored_copy(
            skew_safe_join(priced, ingredient_index, ["new_key"], "inner")
        )

        support = skew_safe_join(
            compute_substitute_support(dishes, menus),
            ingredient_index,
            {"ingredient_key": "new_key"},
            "inner",
        )
        support = steps.store(
            support.selectExpr("context", f"{_PAGE} AS page", "key_no", "support")
        )
        bitmaps = _with_context(
            _build_valid_swap_bitmaps(
                _join_candidate_ingredients(flagged, candidates, steps), limits
            )
        )
        swaps = skew_safe_join(bitmaps, support, ["context", "page"], "inner").where(
            f"bit_get(words[{_WORD}], {_BIT}) = 1"
        )
        best_swaps = swaps.groupBy(*DISH_KEY).agg(
            *aliased_columns(n_swaps="count(*)", rank=f"min({_PACK_RANK_SQL})")
        )
        best_swaps = stored_copy(
            best_swaps.selectExpr(*DISH_KEY, "n_swaps", *_UNPACK_RANK_EXPRS)
        )

    dishes_with_swaps = skew_safe_join(
        flagged.join(best_swaps, DISH_KEY, "left"),
        candidates,
        ["price_list_id", "key_no"],
    )
    output_metrics = {
        "new_cost": "total_cost",
        "new_margin_pct": "margin_pct",
        "new_co2e_kg": "co2e_kg",
    }
    return _with_swap_metrics(dishes_with_swaps).selectExpr(
        *(
            *DISH_KEY,
            "coalesce(n_swaps, 0) AS n_swaps",
            "slot",
            f"{select_slot_column('key')} AS old_key",
            "new_key",
            "support",
        ),
        *(
            f"if(slot IS NULL, NULL, {metric}) AS {alias}"
            for alias, metric in output_metrics.items()
        ),
    )


def _explode_ingredient_lines(dishes: DataFrame) -> DataFrame:
    """Explode dishes into one row per ``slot`` with an ingredient name and a positive quantity."""
    slots_sql = ", ".join(f"{slot}L" for slot in _SLOTS)
    return dishes.selectExpr("*", f"explode(array({slots_sql})) AS slot").where(
        f"{select_slot_column('key')} IS NOT NULL"
    )


def _with_context(lines: DataFrame) -> DataFrame:
    """Add ``ingredient_key`` and ``context``, dropping lines whose dish has no other ingredient line."""
    other_keys_sql = ", ".join(
        f"if(slot = {slot}, NULL, key_{slot})" for slot in _SLOTS
    )
    context_sql = (
        f"sort_array(array_distinct(array_compact(array({other_keys_sql})))) AS context"
    )
    lines_with_context = lines.where(f"coalesce({other_keys_sql}) IS NOT NULL")
    return lines_with_context.selectExpr(
        "*", f"{select_slot_column('key')} AS ingredient_key", context_sql
    )


def _join_candidate_ingredients(
    dishes: DataFrame, candidates: DataFrame, steps: Steps
) -> DataFrame:
    """Join each dish to the candidates in its price list that it does not use, splitting skewed lists across tasks."""
    dishes_with_list = dishes.where("price_list_id IS NOT NULL")
    dish_counts = dishes_with_list.groupBy("price_list_id").agg(
        *aliased_columns(n_dishes="count(*)")
    )
    skewed_lists = steps.store(dish_counts.where(f"n_dishes > {_DISHES_PER_TILE}"))
    join_inputs = (
        skew_safe_join(df, skewed_lists, ["price_list_id"]).fillna({"n_dishes": 1})
        for df in (candidates, dishes_with_list)
    )
    pairs = tiled_join(*join_inputs, "price_list_id", "n_dishes", _DISHES_PER_TILE)
    return pairs.where(" AND ".join(f"NOT new_key <=> {key}" for key in _KEY_COLUMNS))


def _with_swap_metrics(lines: DataFrame) -> DataFrame:
    """Add dish metrics recomputed with the substitute's ``price_per_g`` and ``factor`` in the row's ``slot``."""

    def total_sql(metric: str, replacement_sql: str) -> str:
        return " + ".join(
            f"if(slot = {slot}, {replacement_sql}, coalesce({metric}_{slot}, 0D))"
            for slot in _SLOTS
        )

    totals = lines.selectExpr(
        "*", f"{select_slot_column('qty_g')} AS qty_g"
    ).selectExpr(
        "*",
        f"{total_sql('line_cost', line_cost('qty_g', 'price_per_g'))} AS total_cost",
        f"{total_sql('line_co2e_kg', line_co2e_sql('qty_g', factor_or_zero_sql('factor')))} AS co2e_kg",
    )
    return dish_margin(round_measures(totals, ["total_cost", "co2e_kg"]))


def _build_valid_swap_bitmaps(pairs: DataFrame, limits: Limits) -> DataFrame:
    """Build a bitmap (``words``) per line and ``page``, marking the substitutes that clear the dish's flags."""
    # Filter with a generator because, unlike a predicate, it is not pushed down below the rounding it depends on.
    clears_flags_sql = f"explode(if(NOT ({limits.low()} OR {limits.high()}), array(true), NULL)) AS clears"
    valid_swaps = _with_swap_metrics(_explode_ingredient_lines(pairs)).selectExpr(
        "dish_no", *DISH_KEY, *_KEY_COLUMNS, "slot", "key_no", clears_flags_sql
    )
    bits = valid_swaps.selectExpr(
        "*", f"{_PAGE} AS page", f"{_WORD} AS word", f"shiftleft(1L, {_BIT}) AS bit"
    )
    words_sql = ", ".join(
        f"bit_or(if(word = {word}, bit, 0L))" for word in range(_WORDS_PER_PAGE)
    )
    return bits.groupBy("dish_no", *DISH_KEY, *_KEY_COLUMNS, "slot", "page").agg(
        *aliased_columns(words=f"array({words_sql})")
    )
