"""Tests against hand-calculated results for the ``tests.support.worked`` tables."""

import pytest

from platewise.plans.trading.queries import weekly_trading_results
from tests.support.compare import assert_same_rows, running
from tests.support.worked import JAN_6, JAN_13, JAN_20, WEEK_1, WEEK_2, WEEK_3


@running("preview", "worked")
def test_preview_deduplicates_rows_and_includes_blank_rows(outcome):
    assert sorted(row[1:5] for row in outcome.rows if row[0] == 12) == [
        (2, 1, "Steak", 10.0),
        (4, 2, "Penne", 10.0),
        (6, 3, "Noodles", 10.0),
        (7, 4, None, None),
        (8, 5, "Roast", 4.0),
    ]


@running("weekly_venue_view", "worked")
def test_weekly_view_breaks_ties_by_highest_id_and_includes_weeks_without_uploads(
    outcome,
):
    assert_same_rows(
        outcome.rows,
        [
            (1, WEEK_1, 1, 3, 1, 1, 7 / 3, 14 / 2, 7 / 3, None),
            (1, WEEK_2, 2, 4, 1, 1, 7 / 4, 20 / 3, 8 / 4, 0),
            (1, WEEK_3, 2, 7, 2, 2, 12 / 7, 30 / 6, 13 / 7, 1),
            (2, WEEK_2, 1, 1, 0, 0, 0.0, 5.0, 2.0, None),
            (2, WEEK_3, 1, 1, 0, 0, 0.0, 5.0, 2.0, 0),
        ],
    )


@running("hidden_loss_dishes", "worked")
def test_hidden_loss_imputes_lower_median_cost_and_excludes_exact_sixty_percent_margin(
    outcome,
):
    assert_same_rows(
        outcome.rows,
        [
            (13, 1, "Carbonara", 0.0, 100.0, 4.0, 33.33, 2.0, 2),
            (99, 1, "Flan", 0.0, 100.0, 2.0, 50.0, 2.0, 1),
        ],
    )


@running("margin_after_price_creep", "worked")
def test_latest_quote_overrides_inline_cost_and_padded_names_do_not_match(outcome):
    assert_same_rows(
        outcome.rows,
        [
            (12, 2, 1, 5.0, 50.0, 5.0, 50.0, 0, False),
            (12, 4, 1, 1.0, 90.0, 5.0, 50.0, 1, True),
            (12, 6, 1, 1.0, 90.0, 5.0, 50.0, 1, True),
            (12, 7, 1, 0.0, None, 0.0, None, 0, False),
            (12, 8, 1, 5.0, -25.0, 5.0, -25.0, 0, False),
            (12, 9, 1, 0.0, 100.0, 0.0, 100.0, 0, False),
            (13, 1, 1, 0.0, 100.0, 5.0, 16.67, 1, True),
            (20, 1, 2, 0.0, 100.0, 7.0, -40.0, 1, True),
        ],
    )


@running("price_history", "worked")
def test_price_history_ignores_null_prices_and_starts_new_interval_when_price_reverts(
    outcome,
):
    assert_same_rows(
        outcome.rows,
        [
            (1, "Pasta", 1, 0.01, 1, JAN_6, JAN_13, 1),
            (1, "Pasta", 2, 0.02, 2, JAN_13, JAN_20, 2),
            (1, "Pasta", 3, 0.05, 4, JAN_20, None, 1),
            (1, "Egg", 1, 0.02, 1, JAN_6, JAN_13, 1),
            (1, "Egg", 2, 0.01, 2, JAN_13, JAN_20, 1),
            (1, "Egg", 3, 0.02, 4, JAN_20, None, 1),
            (1, "Beef ", 1, 0.09, 2, JAN_13, None, 1),
            (2, "Egg", 1, 0.07, 5, JAN_20, None, 1),
        ],
    )


@running("price_creep", "worked")
def test_unchanged_price_resets_increase_streak_but_not_creep_flag(outcome):
    assert_same_rows(
        outcome.rows,
        [
            (1, "Pasta", 4, 0.01, 0.05, 400.0, 2, 0, 1, True),
            (1, "Egg", 3, 0.02, 0.02, 0.0, 1, 1, 1, False),
        ],
    )


@running("fill_prices_as_of_upload", "worked")
def test_as_of_fill_uses_price_list_with_equal_timestamp_but_not_later(outcome):
    unfilled = (1, 1, "Egg", None, None, None, None)
    assert_same_rows(
        outcome.rows,
        [(13, 1, 1, "Pasta", 3, 0.02, 0, 2.0), (20, *unfilled), (99, *unfilled)],
    )


@running("menu_revision_diff", "worked")
def test_diff_matches_dishes_by_name_and_occurrence_and_ignores_reordering(outcome):
    assert_same_rows(
        outcome.rows,
        [
            (11, "Penne", 1, 10, "changed", 10.0, 12.0, 1.0, 1.0, 1.0, 1.0),
            (11, "Penne", 2, 10, "removed", None, None, 1.0, None, 1.0, None),
            (12, "Penne", 1, 11, "changed", 12.0, 10.0, 1.0, 1.0, 1.0, 1.0),
            (12, "Noodles", 1, 11, "added", None, 10.0, None, 1.0, None, 1.0),
            (12, "Roast", 1, 11, "added", None, 4.0, None, 5.0, None, 5.0),
            (12, "Tea", 1, 11, "added", None, 2.0, None, 0.0, None, 0.0),
        ],
    )


@running("carbon_cut_list", "worked")
def test_dish_with_lowest_profit_per_kg_co2e_ranks_first(outcome):
    assert_same_rows(
        outcome.rows,
        [
            (10, 2, 1, "Steak", 5.0, 5.0, 5.0, 5.0),
            (11, 1, 1, "Steak", 5.0, 5.0, 5.0, 5.0),
            (12, 8, 1, "Roast", -1.0, 5.0, 5.0, -1.0),
            (13, 1, 1, "Carbonara", 6.0, 1.0, 1.0, 6.0),
            (20, 1, 1, "Omelette", 5.0, 2.0, 2.0, 5.0),
            (99, 1, 1, "Flan", 4.0, 2.0, 2.0, 4.0),
        ],
    )


@running("lower_carbon_alternatives", "worked")
def test_alternative_requires_equal_or_lower_price_and_breaks_ties_by_first_row(
    outcome,
):
    penne = ("Penne", 1.0, 9.0)
    no_match = (5.0, None, None, None, None)
    assert_same_rows(
        outcome.rows,
        [
            (10, 2, 5.0, 1, *penne),
            (11, 1, *no_match),
            (12, 2, 5.0, 4, *penne),
            (12, 8, *no_match),
        ],
    )


@running("menu_engineering", "worked")
def test_corrections_replace_earlier_sales_and_net_refunds_have_null_category(outcome):
    assert_same_rows(
        outcome.rows,
        [
            (
                10,
                1,
                "Penne",
                9.0,
                10,
                10.0,
                90.0,
                10.0,
                1000 / 12,
                20 / 12,
                100 / 12,
                20 / 12,
                "star",
            ),
            (
                10,
                2,
                "Steak",
                5.0,
                2,
                10.0,
                10.0,
                10.0,
                200 / 12,
                20 / 12,
                100 / 12,
                20 / 12,
                "dog",
            ),
            (11, 1, "Steak", 5.0, 0, 0.0, 0.0, 0.0, 0.0, 1.0, 11.0, 1.0, "dog"),
            (
                11,
                2,
                "Penne",
                11.0,
                20,
                20.0,
                220.0,
                20.0,
                100.0,
                1.0,
                11.0,
                1.0,
                "star",
            ),
            (99, 1, "Flan", 4.0, -1, 0.0, -4.0, -2.0, None, None, None, None, None),
        ],
    )


def test_quote_on_week_boundary_applies_to_next_week(spark, data_dirs, tmp_path):
    assert_same_rows(
        weekly_trading_results(spark, data_dirs["worked"], str(tmp_path)).collect(),
        [
            (1, WEEK_1, 12, 12_000, 2000, 2000, 10_000, 1000 / 12, 2000, 2, 2),
            (1, WEEK_2, 20, 24_000, 2000, 4000, 20_000, 1000 / 12, 2000, 0, 0),
        ],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/unbooked_sales").collect(),
        [
            (10, 3, WEEK_1, 5, "no_selling_price"),
            (10, 7, WEEK_1, 1, "unknown_dish"),
            (99, 1, WEEK_2, -1, "unregistered_menu"),
        ],
    )


@running("profit_bridge", "worked")
def test_dish_no_longer_sold_counts_toward_range_effect(outcome):
    assert_same_rows(
        outcome.rows,
        [(1, WEEK_2, 10_000, 20_000, 1, 4000.0, -2000.0, 9000.0, 0.0, -1000.0)],
    )


@running("profit_bridge", "awkward")
def test_bridge_effects_sum_to_profit_change(outcome):
    assert [sum(row[5:]) for row in outcome.rows] == pytest.approx(
        [row[3] - row[2] for row in outcome.rows], abs=0.05
    )
