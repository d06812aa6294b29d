"""Estimate the effects of selling price changes, using same-menu dishes with unchanged prices as controls."""

from pyspark.sql import DataFrame

from platewise.functions.columns import aliased_columns
from platewise.operators.revisions import diff_consecutive_uploads
from platewise.operators.sales import get_latest_sales
from platewise.scaling.checkpoints import Steps, stored_copy
from platewise.scaling.joins import skew_safe_join
from platewise.schema import DISH_KEY

# Gains and elasticities below this magnitude are rounding noise.
_ZERO_THRESHOLD = "1e-5D"
_TOLERANCE = "1e-10D"


def price_change_effects(
    analysis: DataFrame, menus: DataFrame, dish_sales: DataFrame
) -> DataFrame:
    """Return one row per dish whose positive price changed since the previous upload, if both uploads have sales.

    ``expected_portions`` is the counterfactual: at the old price, sales are assumed to follow the ``n_controls`` dishes
    with unchanged prices. ``profit_gain`` is measured against that baseline at the new cost. Both are null unless the
    controls have sales in both uploads. ``venue_elasticity`` is estimated from all of the venue's rows with a baseline.
    """
    portions_sold = (
        get_latest_sales(dish_sales)
        .groupBy(*DISH_KEY)
        .agg(*aliased_columns(portions="greatest(sum(portions), 0)"))
    )
    dishes = analysis.select(
        *DISH_KEY, "dish_name", "selling_price", "total_cost"
    ).join(portions_sold, DISH_KEY, "left")
    dishes = skew_safe_join(
        dishes.fillna({"portions": 0}),
        dish_sales.select("menu_id").distinct(),
        ["menu_id"],
        "semi",
    )
    diff_columns = {
        "price": "selling_price",
        "portions": "portions",
        "cost": "total_cost",
        "row_no": "row_no",
    }

    with Steps(analysis.sparkSession) as steps:
        pairs = steps.store(
            diff_consecutive_uploads(dishes, menus, diff_columns).where(
                "old_price > 0 AND new_price > 0"
            )
        )
        aggregates = {
            "n_controls": "count(*)",
            "old_total": "sum(old_portions)",
            "new_total": "sum(new_portions)",
        }
        control_aggs = {
            name: f"{expr} FILTER (WHERE old_price = new_price)"
            for name, expr in aggregates.items()
        }
        control_totals = pairs.groupBy("menu_id").agg(*aliased_columns(**control_aggs))
        control_totals = control_totals.join(
            menus.select("menu_id", "venue_id"), "menu_id"
        )
        expected = "if(old_total > 0 AND new_total > 0, double(old_portions) * new_total / old_total, NULL)"
        gain = "new_portions * (new_price - new_cost) - expected_portions * (old_price - new_cost)"
        changes = skew_safe_join(
            pairs.where("old_price <> new_price"), control_totals, ["menu_id"], "inner"
        ).selectExpr(
            *(
                "menu_id",
                "new_row_no AS row_no",
                "venue_id",
                "old_price",
                "new_price",
                "old_portions",
                "new_portions",
            ),
            *(
                "n_controls",
                f"{expected} AS expected_portions",
                f"{_zero_if_negligible(gain)} AS profit_gain",
            ),
        )
        changes = stored_copy(changes)
    return skew_safe_join(changes, estimate_venue_elasticities(changes), ["venue_id"])


def estimate_venue_elasticities(changes: DataFrame) -> DataFrame:
    """Estimate each venue's elasticity b in ``expected_portions * (new_price / old_price) ** b`` by maximum likelihood.

    This is a Poisson regression with one coefficient. Its score equation balances terms increasing in b against terms
    decreasing in b, so it has a unique root if neither side is empty; otherwise the venue is omitted. Newton's method on
    the nearly linear log ratio of the two sides converges in a few iterations, falling back to bisection when a step
    leaves the bracket. Each iteration is one partial aggregation over the venues that have not converged.
    """
    grouped = changes.where("expected_portions > 0").groupBy(
        "venue_id", *aliased_columns(x="ln(new_price / old_price)")
    )
    with Steps(changes.sparkSession) as steps:
        observations = steps.store(
            grouped.agg(
                *aliased_columns(
                    sold="sum(new_portions)", expected="sum(expected_portions)"
                )
            )
        )
        solvability_checks = aliased_columns(
            rises="any(x > 0 OR x < 0 AND sold > 0)",
            falls="any(x < 0 OR x > 0 AND sold > 0)",
        )
        solvable_venues = (
            observations.groupBy("venue_id")
            .agg(*solvability_checks)
            .where("rises AND falls")
        )
        initial_columns = (
            "0D AS b",
            "double(NULL) AS low",
            "double(NULL) AS high",
            "true AS is_open",
        )
        state = steps.store(solvable_venues.selectExpr("venue_id", *initial_columns))
        while not state.where("is_open").isEmpty():
            updated = _newton_step(observations, state.where("is_open"))
            state = steps.store(
                state.where("NOT is_open").unionByName(updated), replacing=state
            )
        return stored_copy(
            state.selectExpr(
                "venue_id", f"{_zero_if_negligible('b')} AS venue_elasticity"
            )
        )


def _newton_step(observations: DataFrame, state: DataFrame) -> DataFrame:
    terms = skew_safe_join(observations, state, ["venue_id"], "inner").selectExpr(
        "*", "abs(x) * expected * exp(b * x) AS fitted"
    )
    score_sums = terms.groupBy("venue_id", "b", "low", "high").agg(
        *aliased_columns(
            rising="sum(if(x > 0, fitted, -x * sold))",
            falling="sum(if(x < 0, fitted, x * sold))",
            rise="sum(if(x > 0, x * fitted, 0))",
            fall="sum(if(x < 0, -x * fitted, 0))",
        )
    )
    proposals = score_sums.selectExpr(
        *(
            "venue_id",
            "b",
            "if(rising < falling, b, low) AS low",
            "if(rising < falling, high, b) AS high",
        ),
        "ln(rising) - ln(falling) AS gap",
        "b - try_divide(gap, try_divide(rise, rising) + try_divide(fall, falling)) AS newton",
    )
    is_converged = f"coalesce(abs(gap) < {_TOLERANCE}, false)"
    is_in_bracket = "newton > coalesce(low, double('-inf')) AND newton < coalesce(high, double('inf'))"
    bisection = "coalesce((low + high) / 2, low + abs(low) + 1, high - abs(high) - 1)"
    return proposals.selectExpr(
        *(
            "venue_id",
            f"if({is_converged} OR {is_in_bracket}, coalesce(newton, b), {bisection}) AS b",
            "low",
            "high",
        ),
        f"NOT ({is_converged} OR {bisection} <=> low OR {bisection} <=> high) AS is_open",
    )


def _zero_if_negligible(value: str) -> str:
    return f"if(abs({value}) < {_ZERO_THRESHOLD}, 0D, {value})"
