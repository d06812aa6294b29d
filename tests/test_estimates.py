"""Test that approximate results stay within their documented error bounds."""

import random

import numpy as np
import pytest

from platewise.operators.error_bars import mean_ci_by_dish_name
from platewise.operators.rankings import METRICS
from tests.support.awkward import frame
from tests.support.compare import running
from tests.support.plain import group_records


def is_95_percent_interval(values, low, high):
    """Return whether the bounds are near the 2.5% and 97.5% quantiles of a much larger bootstrap of the mean."""
    means = np.random.default_rng(99).choice(values, (20_000, len(values))).mean(axis=1)
    bounds = np.quantile(means, [0.005, 0.055, 0.945, 0.995], method="inverted_cdf")
    tol = 1e-9 * max(1, *map(abs, values))
    assert min(values) - tol <= low <= high <= max(values) + tol
    return (
        bounds[0] - tol <= low <= bounds[1] + tol
        and bounds[2] - tol <= high <= bounds[3] + tol
    )


def test_sharded_confidence_intervals_are_independent_of_input_order(spark):
    rng = random.Random(4)
    profits = {
        "spread": [round(rng.lognormvariate(1, 1), 2) for _ in range(300)],
        "one outlier": [1.0] * 99 + [5000.0],
        "all equal": [2.5] * 40,
        "small": [1.0, 3.0],
    }
    ddl = "menu_id BIGINT, row_no BIGINT, dish_name STRING, " + ", ".join(
        f"{metric} DOUBLE" for metric in METRICS
    )
    samples = [
        (name, profit) for name, values in profits.items() for profit in values
    ] + [("blank", None)] * 30
    rows = [
        (1, row_no, name, None, None, profit)
        for row_no, (name, profit) in enumerate(samples)
    ]

    intervals = sorted(
        mean_ci_by_dish_name(frame(spark, ddl, rows), shard_size=16).collect()
    )
    assert [interval.dish_name for interval in intervals] == sorted(profits)
    for interval in intervals:
        assert interval.mean == pytest.approx(np.mean(profits[interval.dish_name]))
        assert is_95_percent_interval(
            profits[interval.dish_name], interval.ci_low, interval.ci_high
        )
    assert (
        sorted(
            mean_ci_by_dish_name(
                frame(spark, ddl, rows[::-1]).repartition(5), shard_size=16
            ).collect()
        )
        == intervals
    )


@running("approx_ingredient_reach", "medium", "awkward")
def test_approx_ingredient_reach_is_within_five_percent(outcome):
    venue_by_menu = {
        menu["menu_id"]: menu["venue_id"] for menu in outcome.stored("menus")
    }
    name_by_dish = {
        (dish["menu_id"], dish["row_no"]): dish["dish_name"]
        for dish in outcome.stored("dishes")
    }
    lines_by_ingredient = group_records(
        outcome.stated("recipe_lines"), "ingredient_key"
    )
    assert sorted(row[:1] for row in outcome.rows) == sorted(lines_by_ingredient)

    def compute_distinct_counts(key):
        occurrences = [
            (
                line["menu_id"],
                venue_by_menu.get(line["menu_id"]),
                name_by_dish[line["menu_id"], line["row_no"]],
            )
            for line in lines_by_ingredient[key,]
        ]
        return [len(set(column) - {None}) for column in zip(*occurrences)]

    exact = np.array([compute_distinct_counts(row[0]) for row in outcome.rows])
    error = abs(np.array([row[1:] for row in outcome.rows]) - exact)
    assert ((error <= np.maximum(0.05 * exact, 1)).mean(axis=0) >= 0.99).all()
    assert (error <= np.maximum(0.15 * exact, 2)).all() and not error[exact == 0].any()
