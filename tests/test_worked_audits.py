"""Tests for audits, scenarios and rollups against hand-calculated results for the ``tests.support.worked`` tables."""

from datetime import date

from tests.support.compare import assert_same_rows, running

JAN, FEB, MAR, APR, MAY, JUN, JUL, AUG, SEP, OCT = (
    date(2025, month, 1) for month in range(1, 11)
)
STEAKS = [(10, 2), (11, 1), (12, 2)]


@running("menu_data_gaps", "worked")
def test_data_gaps_count_each_dish_once_and_include_unregistered_menus(outcome):
    assert sorted(outcome.rows) == [
        (10, True, 3, 1, 0, 1, 0, 0, 0, 0, 0, 0),
        (11, True, 2, 0, 0, 0, 0, 0, 0, 0, 0, 0),
        (12, True, 6, 1, 1, 1, 2, 0, 0, 0, 0, 0),
        (13, True, 1, 0, 0, 0, 0, 1, 0, 1, 0, 0),
        (20, True, 1, 0, 0, 0, 0, 0, 0, 1, 0, 0),
        (99, False, 1, 0, 0, 0, 0, 0, 0, 1, 0, 0),
    ]


@running("unknown_ingredients", "untidy")
def test_unknown_ingredients_include_empty_and_case_mismatched_names(outcome):
    assert_same_rows(
        outcome.rows,
        [("Saffron", 2, 1, 1, 80.0), ("", 1, 1, 2, 90.0), ("egg", 1, 1, 3, 100.0)],
    )


@running("price_list_audit", "worked")
def test_audit_counts_overridden_padded_blanked_unused_and_missing_prices(outcome):
    assert sorted(outcome.rows) == [
        (1, 3, 0, 2, 1, 0, 0, 1, 1),
        (2, 3, 0, 3, 0, 1, 0, 3, 0),
        (3, 3, 0, 2, 1, 0, 1, 2, 0),
        (4, 2, 0, 2, 0, 0, 0, 2, 0),
        (5, 1, 0, 1, 0, 0, 0, 1, 0),
        (9, 1, 0, 1, 0, 0, 0, 1, 0),
    ]


@running("stale_inline_costs", "untidy")
def test_inline_cost_is_stale_when_zero_or_off_by_over_ten_percent(outcome):
    assert_same_rows(
        outcome.rows,
        [
            (1, 1, 1, "Pasta", 0.01, 0.02, "under", 1.0),
            (1, 1, 2, "Egg", 0.02, 0.01, "over", -1.0),
            (1, 3, 1, "Egg", 0.0, 0.01, "under", 1.0),
        ],
    )


@running("duplicate_recipes", "worked")
def test_duplicate_detection_ignores_dish_names_costs_padding_and_fourth_slot(outcome):
    pasta = (10, 1, 1, 6, 4, 3, 6.0, 12.0)
    beef = (10, 2, 1, 4, 3, 2, 4.0, 10.0)
    egg = (20, 1, 1, 2, 2, 2, 4.0, 5.0)
    assert sorted(outcome.rows) == [pasta, beef, egg]


@running("monthly_price_index", "untidy")
def test_price_index_uses_lower_median_and_has_null_ratio_after_gap(outcome):
    doubling_rows = [
        ("Egg", month, 1, 1, 0.01 * 2**n, 100.0 * 2**n, 2.0)
        for n, month in enumerate([FEB, MAR, APR, MAY], 1)
    ]
    base_rows = [
        ("Egg", JAN, 2, 2, 0.01, 100.0, None),
        ("Pasta", JAN, 1, 1, 0.02, 100.0, None),
    ]
    assert_same_rows(
        outcome.rows,
        [*base_rows, *doubling_rows, ("Egg", JUL, 1, 1, 0.64, 6400.0, None)],
    )


@running("forecast_ingredient_prices", "untidy")
def test_price_forecast_extrapolates_monthly_doubling(outcome):
    assert_same_rows(
        outcome.rows,
        [
            ("Egg", AUG, 6, 2.0, 1.28),
            ("Egg", SEP, 6, 2.0, 2.56),
            ("Egg", OCT, 6, 2.0, 5.12),
        ],
    )


@running("analyze_with_shared_prices", "worked")
def test_highest_id_price_list_applies_to_all_menus_including_unregistered(outcome):
    assert_same_rows(
        outcome.rows,
        [
            *((*dish, 5.0, 50.0, 5.0, True, 0) for dish in [(10, 1), *STEAKS]),
            *((*dish, 1.0, 90.0, 9.0, False, 0) for dish in [(12, 4), (12, 6)]),
            (10, 3, 5.0, None, None, False, 0),
            (11, 2, 5.0, 58.33, 7.0, True, 0),
            (12, 7, 0.0, None, None, False, 0),
            (12, 8, 5.0, -25.0, -1.0, True, 0),
            (12, 9, 0.0, 100.0, 2.0, False, 0),
            (13, 1, 5.0, 16.67, 1.0, True, 0),
            (20, 1, 8.0, -60.0, -3.0, True, 0),
            (99, 1, 8.0, -100.0, -4.0, True, 0),
        ],
    )


@running("four_slot_analysis", "untidy")
def test_beef_in_fourth_slot_triggers_margin_and_carbon_warnings(outcome):
    assert outcome.rows == [
        (1, 4, 6.0, 5.0, 37.5, 3.0, "⚠️ Low margin  🌍 High CO₂", True, True)
    ]


@running("flagged_dish_drivers", "worked")
def test_flagged_dish_drivers_report_required_reduction_in_grams(outcome):
    cuts = {"low_margin": [20.0, 20.0, 20.0, 68.0], "high_co2e": [40.0] * 4}
    dishes = [*STEAKS, (12, 8)]
    expected = [
        (*dish, flag, 1, "Beef", 100.0, 100.0, grams)
        for flag in cuts
        for dish, grams in zip(dishes, cuts[flag])
    ]
    assert_same_rows(outcome.rows, expected)


@running("target_selling_prices", "worked")
def test_target_prices_for_low_margin_and_unpriced_dishes(outcome):
    steak_rows = [(*dish, "Steak", 10.0, 5.0, 12.5, 2.5, 25.0) for dish in STEAKS]
    other_rows = [
        (10, 3, "Penne", None, 1.0, 2.5, None, None),
        (12, 8, "Roast", 4.0, 5.0, 12.5, 8.5, 212.5),
    ]
    assert_same_rows(outcome.rows, steak_rows + other_rows)


@running("profit_carbon_frontier", "untidy")
def test_pareto_frontier_requires_higher_profit_for_higher_carbon(outcome):
    assert sorted(outcome.rows) == [
        (1, 1, "Penne", 7.0, 3.0, 2),
        (1, 4, "Ragu", 6.0, 1.0, 1),
        (3, 1, "PENNE", 4.0, 5.0, 1),
    ]


@running("portfolio_rollup", "untidy")
def test_rollup_computes_subtotals_and_lower_medians(outcome):
    first_venue = (1, 4, 0, 0, 0, 7.1 / 4, 7 / 4, 73.75)
    february = (1, 1, 1, 1, 0, 4.0, 5.0, 50.0)
    assert_same_rows(
        outcome.rows,
        [
            ("venue_month", 1, JAN, *first_venue),
            ("venue_month", 2, JAN, 1, 1, 0, 0, 0, 0.0, 0.0, 100.0),
            ("venue_month", 2, FEB, *february),
            ("venue", 1, None, *first_venue),
            ("venue", 2, None, 2, 2, 1, 1, 0, 2.0, 2.5, 50.0),
            ("month", None, JAN, 2, 5, 0, 0, 0, 7.1 / 5, 7 / 5, 75.0),
            ("month", None, FEB, *february),
            ("all", None, None, 3, 6, 1, 1, 0, 11.1 / 6, 2.0, 73.75),
        ],
    )


@running("dish_peer_benchmark", "untidy")
def test_peers_are_grouped_by_normalized_name_on_current_menus(outcome):
    percentiles = {
        (1, 1): (100.0, 50.0, 50.0),
        (1, 2): (0.0, 100.0, 0.0),
        (3, 1): (0.0, 0.0, 100.0),
    }
    assert_same_rows(
        outcome.rows,
        [(*dish, "penne", 3, 2, 8.0, *ranks) for dish, ranks in percentiles.items()],
    )


@running("ingredient_contribution", "worked")
def test_ingredient_shares_are_per_venue_and_cost_share_is_null_for_zero_total(outcome):
    assert_same_rows(
        outcome.rows,
        [
            (1, "Pasta", 6, 4, 1, 600.0, 5.0, 6.0, 20.0, 600 / 26),
            (1, "Beef", 4, 3, 0, 400.0, 20.0, 20.0, 80.0, 2000 / 26),
            (2, "Egg", 1, 1, 1, 100.0, 0.0, 2.0, None, 100.0),
        ],
    )
