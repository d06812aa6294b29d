"""Ingredient usage for the portions sold, with sub-recipes expanded into their ingredients."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from platewise.functions.columns import aliased_columns, sum_columns
from platewise.operators.factors import factor_or_zero_sql, line_co2e_sql, lookup_factor
from platewise.operators.recipes import conform_dishes, recipe_lines
from platewise.operators.sales import (
    EXPLODE_SALES_SQL,
    join_quotes_as_of_week_end,
    collect_sales_by_dish,
)
from platewise.operators.sub_recipes import preparation_names, sub_recipe_rollup
from platewise.scaling.checkpoints import Steps, stored_copy
from platewise.scaling.joins import skew_safe_join
from platewise.scaling.sizes import spread
from platewise.schema import DISH_KEY, STANDARD_SLOTS, dish_columns, slot_numbers

_TARGET_JOIN_KEYS = {"menu_id": "menu_id", "target": "row_no"}


def compute_portion_usage(dishes: DataFrame) -> DataFrame:
    """Compute each ingredient's grams per dish portion, in total (``used_g``) and from sub-recipes (``prepared_g``).

    Only lines with a positive quantity are included. A line that references another dish on the same menu is replaced
    by that dish's lines, scaled to the referencing quantity, unless that dish has no lines or leads to a cycle. Each
    iteration substitutes the targets as expanded so far, halving the chain depth (pointer jumping).
    """
    slots = slot_numbers(STANDARD_SLOTS)
    columns = dish_columns(STANDARD_SLOTS)
    positive_quantities = {
        f"qty_g_{slot}": expr(f"if(qty_g_{slot} > 0, qty_g_{slot}, NULL)")
        for slot in slots
    }
    dishes = conform_dishes(dishes).withColumns(positive_quantities)
    with Steps(dishes.sparkSession) as steps:
        lines = recipe_lines(dishes).select(*DISH_KEY, "ingredient_key", "qty_g")
        lines = steps.store(
            skew_safe_join(
                lines, preparation_names(dishes), ["menu_id", "ingredient_key"]
            )
        )
        targets = (
            lines.where("target IS NOT NULL")
            .selectExpr("menu_id", "target AS row_no")
            .distinct()
        )
        # Sub-recipes only reference other sub-recipes, so cycle detection can skip the remaining dishes.
        sub_recipes = steps.store(
            dishes.select(*DISH_KEY, *columns).join(targets, DISH_KEY, "semi")
        )
        acyclic_targets = targets.join(
            sub_recipe_rollup(sub_recipes).where("circular"), DISH_KEY, "anti"
        )
        target_lines = steps.store(lines.join(acyclic_targets, DISH_KEY, "semi"))
        weights = steps.store(
            target_lines.groupBy(*DISH_KEY).agg(*aliased_columns(weight="sum(qty_g)"))
        )

        # Iterate over the sub-recipes only, then expand them into all dishes in a single pass.
        sub_recipe_lines = steps.store(_resolve_line_targets(target_lines, weights))
        while not sub_recipe_lines.where("target IS NOT NULL").isEmpty():
            sub_recipe_lines = steps.store(
                _expand_sub_recipes(sub_recipe_lines, sub_recipe_lines, weights),
                replacing=sub_recipe_lines,
            )
        return stored_copy(
            _expand_sub_recipes(
                _resolve_line_targets(lines, weights), sub_recipe_lines, weights
            ).drop("target")
        )


def weekly_ingredient_usage(
    dish_sales: DataFrame,
    portion_usage: DataFrame,
    menus: DataFrame,
    quotes: DataFrame,
    factors: DataFrame | None = None,
) -> DataFrame:
    """Compute grams used per venue, week and ingredient from sales and the output of ``compute_portion_usage``.

    Spend uses the venue's latest quote before the end of the week, if any. The footprint uses the ingredient's carbon
    factor, defaulting to 0. Non-positive sales and sales for unregistered menus are excluded.
    """
    sales_by_dish = skew_safe_join(
        collect_sales_by_dish(dish_sales),
        menus.select("menu_id", "venue_id"),
        ["menu_id"],
        "inner",
    )
    # Explode the weeks only after this final shuffle, whose partitioning serves both the aggregation and the quote join.
    lines = spread(
        skew_safe_join(sales_by_dish, portion_usage, DISH_KEY, "inner"),
        "venue_id",
        "ingredient_key",
    )
    sales = lines.selectExpr("*", EXPLODE_SALES_SQL).where("portions > 0")
    aggregations = aliased_columns(
        n_dishes="count(*)",
        used_g="sum(portions * used_g)",
        prepared_g="sum(portions * prepared_g)",
    )
    weekly_usage = sales.groupBy("venue_id", "week_start", "ingredient_key").agg(
        *aggregations
    )

    priced_usage = join_quotes_as_of_week_end(
        weekly_usage.withColumnRenamed("ingredient_key", "ingredient"), quotes, "left"
    )
    priced_usage = priced_usage.withColumnRenamed("ingredient", "ingredient_key")
    return lookup_factor(priced_usage, "ingredient_key", "factor", factors).selectExpr(
        *(*weekly_usage.columns, "quote AS price_per_g", "used_g * quote AS spend"),
        f"{line_co2e_sql('used_g', factor_or_zero_sql('factor'))} AS co2e_kg",
    )


def _resolve_line_targets(lines: DataFrame, weights: DataFrame) -> DataFrame:
    """Resolve each line to its ``target`` if that target has a weight, otherwise to its ``ingredient_key``."""
    linked_lines = skew_safe_join(
        lines.where("target IS NOT NULL"), weights.hint("merge"), _TARGET_JOIN_KEYS
    )
    return linked_lines.unionByName(
        lines.where("target IS NULL"), allowMissingColumns=True
    ).selectExpr(
        *(*DISH_KEY, "if(weight IS NULL, ingredient_key, NULL) AS ingredient_key"),
        *(
            "if(weight IS NULL, NULL, target) AS target",
            "qty_g AS used_g",
            "0D AS prepared_g",
        ),
    )


def _expand_sub_recipes(
    lines: DataFrame, sub_recipe_lines: DataFrame, weights: DataFrame
) -> DataFrame:
    """Replace each line that has a ``target`` with the target's scaled lines, then sum by dish, ingredient and target."""
    part_sql = "struct(ingredient_key, target, used_g / weight AS share) AS part"
    # Use sort-merge joins: broadcasts from each iteration would accumulate on the driver until its next full GC.
    shares = (
        sub_recipe_lines.join(weights.hint("merge"), DISH_KEY)
        .selectExpr(*DISH_KEY, part_sql)
        .hint("merge")
    )
    expanded_lines = skew_safe_join(
        lines.where("target IS NOT NULL"), shares, _TARGET_JOIN_KEYS, "inner"
    ).selectExpr(
        *(*DISH_KEY, "part.ingredient_key", "part.target"),
        *("used_g * part.share AS used_g", "used_g * part.share AS prepared_g"),
    )
    all_lines = lines.where("target IS NULL").unionByName(expanded_lines)
    return all_lines.groupBy(*DISH_KEY, "ingredient_key", "target").agg(
        *sum_columns(["used_g", "prepared_g"])
    )
