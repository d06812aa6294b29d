"""Test venue price levels against a dense least-squares solution."""

import math
from collections import Counter

import numpy as np
import pytest

from platewise.operators.price_levels import venue_price_levels
from platewise.scaling.checkpoints import Steps
from tests.support.awkward import frame
from tests.support.compare import assert_same_rows, running
from tests.support.plain import find_connected_components

QUOTES_SCHEMA = "venue_id BIGINT, ingredient STRING, price_per_g DOUBLE"


def solve_price_levels_dense(quotes):
    quote_counts = Counter(venue for venue, _, _ in quotes)
    column_index = {
        key: index
        for index, key in enumerate([*quote_counts, *{name for _, name, _ in quotes}])
    }
    design_matrix = np.zeros((len(quotes), len(column_index)))
    for row, (venue, name, _) in enumerate(quotes):
        design_matrix[row, [column_index[venue], column_index[name]]] = 1
    effects = dict(
        zip(
            column_index,
            np.linalg.lstsq(design_matrix, np.log([price for _, _, price in quotes]))[
                0
            ],
        )
    )

    components = find_connected_components(
        column_index, [quote[:2] for quote in quotes]
    )
    for venue, n_quotes in quote_counts.items():
        market = components[venue] & set(quote_counts)
        yield venue, n_quotes, min(market), math.exp(
            effects[venue] - np.mean([effects[other] for other in market])
        )


@running("venue_price_levels", "small", "awkward")
def test_price_levels_match_dense_least_squares(outcome):
    venue_by_price_list = {
        row["price_list_id"]: row["venue_id"] for row in outcome.stored("price_lists")
    }
    quotes = [
        (
            venue_by_price_list[row["price_list_id"]],
            row["ingredient"],
            row["price_per_g"],
        )
        for row in outcome.stated("latest_prices")
        if (row["price_per_g"] or 0) > 0 and row["price_list_id"] in venue_by_price_list
    ]
    assert_same_rows(outcome.rows, solve_price_levels_dense(quotes))


def test_handles_venue_chain_disconnected_market_and_isolated_venue(spark):
    chain = [
        (venue, f"link {venue + offset}", (1 + venue / 7) * (2 + offset))
        for venue in range(6)
        for offset in (0, 1)
    ]
    pair = [(10, "Salt", 1.0), (10, "Salt", 4.0), (11, "Salt", 8.0), (11, "Sumac", 5.0)]
    quotes = [*chain, *pair, (20, "Yuzu", 3.0), (20, "Yuzu", 30.0)]

    levels = venue_price_levels(frame(spark, QUOTES_SCHEMA, quotes)).collect()
    assert_same_rows(levels, solve_price_levels_dense(quotes))
    assert_same_rows(
        sorted(levels)[-3:], [(10, 2, 10, 0.5), (11, 2, 10, 2.0), (20, 2, 20, 1.0)]
    )


@pytest.fixture
def stored(monkeypatch):
    """Record every intermediate DataFrame that the solver checkpoints."""
    checkpointed_dfs = []

    class StepsSpy(Steps):
        def store(self, df, replacing=None):
            checkpointed_dfs.append(df)
            return super().store(df, replacing)

    monkeypatch.setattr("platewise.operators.price_levels.Steps", StepsSpy)
    return checkpointed_dfs


def test_long_venue_chain_converges_within_checkpoint_limit(spark, stored):
    session = spark.newSession()
    rng = np.random.default_rng(5)
    quotes = [
        (venue, f"link {position + offset}", rng.uniform(0.9, 1.1))
        for position, venue in enumerate(rng.permutation(1000).tolist())
        for offset in (0, 1)
    ]
    assert_same_rows(
        venue_price_levels(frame(session, QUOTES_SCHEMA, quotes)).collect(),
        solve_price_levels_dense(quotes),
    )
    assert 0 < sum(df.sparkSession is session for df in stored) < 70


def test_ladder_graph_attached_to_dense_market_converges_within_checkpoint_limit(
    spark, stored
):
    session = spark.newSession()
    rng = np.random.default_rng(6)
    ladder_edges = [
        (venue, name)
        for venue in range(400)
        for name in (f"rung {venue // 2}", f"{venue}", f"{venue + 2}")
    ]
    dense_edges = [
        (-venue, f"staple {name}") for venue in range(12) for name in range(12)
    ]
    quotes = [
        (*edge, rng.uniform(0.5, 2))
        for edge in ladder_edges + dense_edges + dense_edges[::7]
    ]
    assert_same_rows(
        venue_price_levels(frame(session, QUOTES_SCHEMA, quotes)).collect(),
        solve_price_levels_dense(quotes),
    )
    assert 0 < sum(df.sparkSession is session for df in stored) < 90


def test_raises_when_tolerance_is_unreachable(spark, monkeypatch):
    # Without this override, a graph this small would be fully eliminated before the first iteration.
    monkeypatch.setattr("platewise.operators.price_levels._THIN_ARCS", 2)
    quotes = [
        (venue, name, 1 + venue * ord(name) % 7) for venue in range(3) for name in "abc"
    ]
    with pytest.raises(RuntimeError, match="came within .* of balance"):
        venue_price_levels(frame(spark, QUOTES_SCHEMA, quotes), tolerance=-1)
