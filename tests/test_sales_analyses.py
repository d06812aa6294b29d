"""Test price changes, recipe swaps and ingredient usage against pure-Python reference implementations."""

import math
from collections import defaultdict
from datetime import datetime, time, timedelta
from functools import cache
from operator import itemgetter

import pytest

from platewise import schema
from platewise.operators.price_changes import estimate_venue_elasticities
from platewise.operators.usage import compute_portion_usage
from tests.support.awkward import frame
from tests.support.compare import assert_same_rows, running
from tests.support.plain import group_records

get_dish_key = itemgetter("menu_id", "row_no")


def get_latest_sales(outcome):
    reports = sorted(outcome.stored("dish_sales"), key=itemgetter("reported_at"))
    return {
        (get_dish_key(report), report["week_start"]): report["portions"] or 0
        for report in reports
    }


def index_rows_by_key(outcome, table, key):
    return {row[key]: row for row in outcome.stored(table)}


def snap_to_zero(value):
    return value if value is None or abs(value) >= 1e-5 else 0.0


def estimate_elasticity(changes):
    """Estimate price elasticity by bisection from (old price, new price, portions sold, expected portions) tuples."""
    points = [
        (math.log(new_price / old_price), sold, expected)
        for old_price, new_price, sold, expected in changes
        if expected
    ]

    def compute_score(beta):
        return sum(
            x * (sold - expected * math.exp(min(beta * x, 600)))
            for x, sold, expected in points
        )

    low, high = -1e9, 1e9
    if not compute_score(low) > 0 > compute_score(high):
        return None
    for _ in range(200):
        low, high = (
            ((low + high) / 2, high)
            if compute_score((low + high) / 2) > 0
            else (low, (low + high) / 2)
        )
    return snap_to_zero(low)


def test_elasticity_handles_exact_extreme_and_undefined_cases(spark):
    changes_by_venue = {
        "doubled price, quartered sales": [(5.0, 10.0, 5, 20.0)],
        "no effect": [(5.0, 6.0, 7, 7.0), (5.0, 4.0, 9, 9.0)],
        "a hundredth of a cent": [(10.0, 10.0001, 1, 1000.0)],
        "very unlike changes": [
            (10.0, 10.005, 9000, 1.0),
            (1e-7, 12.5, 0, 1e-9),
            (10.0, 9.999, 0, 5000.0),
        ],
        "nothing sold either way": [(5.0, 6.0, 0, 7.0), (5.0, 4.0, 0, 9.0)],
        "nothing sold after a rise": [(5.0, 6.0, 0, 7.0)],
        "nothing expected": [(5.0, 6.0, 3, 0.0), (5.0, 6.0, 3, None)],
    }
    ddl = "venue_id STRING, old_price DOUBLE, new_price DOUBLE, new_portions BIGINT, expected_portions DOUBLE"
    changes_df = frame(
        spark,
        ddl,
        [
            (venue, *change)
            for venue, changes in changes_by_venue.items()
            for change in changes
        ],
    )
    actual = dict(estimate_venue_elasticities(changes_df).collect())

    assert (
        actual["doubled price, quartered sales"] == pytest.approx(-2)
        and actual["no effect"] == 0
    )
    assert {venue: actual.get(venue) for venue in changes_by_venue} == pytest.approx(
        {v: estimate_elasticity(changes_by_venue[v]) for v in changes_by_venue}
    )


@running("weekly_ingredient_usage", "medium", "awkward")
def test_weekly_ingredient_usage_matches_reference(outcome):
    menus = index_rows_by_key(outcome, "menus", "menu_id")
    price_lists = index_rows_by_key(outcome, "price_lists", "price_list_id")
    factors = {
        row["ingredient"]: row["co2e_per_kg"]
        for row in outcome.stored("carbon_factors")
    }
    recipes = group_records(
        (line for line in outcome.stated("recipe_lines") if line["qty_g"] > 0),
        "menu_id",
        "row_no",
    )
    dishes = sorted(outcome.stored("dishes"), key=get_dish_key, reverse=True)
    dish_by_name = {
        (d["menu_id"], name): get_dish_key(d)
        for d in dishes
        if (name := (d["dish_name"] or "").strip())
    }
    positive_prices = (
        row for row in outcome.stated("latest_prices") if (row["price_per_g"] or 0) > 0
    )
    quotes = [
        row | price_lists[row["price_list_id"]]
        for row in positive_prices
        if row["price_list_id"] in price_lists
    ]
    quotes = group_records(
        sorted(quotes, key=itemgetter("uploaded_at", "price_list_id")),
        "venue_id",
        "ingredient",
    )

    def reaches_cycle(dish, path=()):
        sub_recipes = (
            dish_by_name.get((dish[0], line["ingredient_key"]))
            for line in recipes[dish]
        )
        return dish in path or any(
            reaches_cycle(sub_recipe, (*path, dish))
            for sub_recipe in sub_recipes
            if sub_recipe
        )

    @cache
    def expand_recipe(dish):
        ingredients = []
        for line in recipes[dish]:
            sub_recipe = dish_by_name.get((dish[0], line["ingredient_key"]))
            if sub_recipe and recipes[sub_recipe] and not reaches_cycle(sub_recipe):
                scale = line["qty_g"] / sum(
                    sub_line["qty_g"] for sub_line in recipes[sub_recipe]
                )
                ingredients += [
                    (key, grams * scale, True)
                    for key, grams, _ in expand_recipe(sub_recipe)
                ]
            else:
                ingredients.append((line["ingredient_key"], line["qty_g"], False))
        return ingredients

    usage, expected = defaultdict(list), []
    for (dish, week), portions in get_latest_sales(outcome).items():
        for key, grams, from_sub_recipe in (
            expand_recipe(dish) if portions > 0 and dish[0] in menus else []
        ):
            usage[menus[dish[0]]["venue_id"], week, key].append(
                (dish, portions * grams, portions * grams * from_sub_recipe)
            )
    for (venue_id, week, key), records in usage.items():
        (sold_dishes, used_grams, sub_recipe_grams), week_end = zip(
            *records
        ), datetime.combine(week, time()) + timedelta(7)
        price = [
            None,
            *(
                quote["price_per_g"]
                for quote in quotes[venue_id, key]
                if quote["uploaded_at"] < week_end
            ),
        ][-1]
        metrics = (
            price,
            price and sum(used_grams) * price,
            sum(used_grams) / 1000 * factors.get(key, 0),
        )
        expected.append(
            (
                venue_id,
                week,
                key,
                len(set(sold_dishes)),
                sum(used_grams),
                sum(sub_recipe_grams),
                *metrics,
            )
        )
    assert any(row[5] for row in expected)
    assert_same_rows(outcome.rows, expected)


def test_expands_deeply_nested_sub_recipes_unless_they_reach_a_cycle(spark):
    chain = [
        (1, n, f"Step {n}", None, f"Step {n + 1}", 10.0 * n) for n in range(2, 100)
    ]
    chain += [
        (
            1,
            100,
            "Step 100",
            None,
            "Egg",
            30.0,
            None,
            "Water",
            10.0,
            None,
            "Step 2",
            0.0,
        ),
        (1, 101, "Water"),
    ]
    cycle = [
        (1, 102, "Sauce", None, "Stock", 5.0),
        (1, 103, "Stock", None, "Stock", 5.0),
    ]
    dish = (1, 1, "Pie", None, "Step 2", 100.0, None, "Sauce", 20.0, None, "Egg", 5.0)
    actual = (
        compute_portion_usage(
            frame(spark, schema.DISHES_SCHEMA, [dish, *chain, *cycle])
        )
        .where("row_no = 1")
        .collect()
    )
    assert_same_rows(
        actual,
        [
            (1, 1, "Egg", 80.0, 75.0),
            (1, 1, "Water", 25.0, 25.0),
            (1, 1, "Sauce", 20.0, 0.0),
        ],
    )
