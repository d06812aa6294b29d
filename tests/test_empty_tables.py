"""Queries that look at their data while they are being built also work when there is none."""

from tests.support.compare import running

EAGER_QUERIES = [
    "analyze_dishes",
    "analyze_workbook_uploads",
    "dish_segments",
    "forecast_dish_sales",
    "impute_list_prices",
    "ingredient_pairings",
    "ingredient_spelling_groups",
    "mean_ci_by_dish_name",
    "menu_chart_tables",
    "menu_families",
    "predict_high_co2e_from_name",
    "price_change_effects",
    "profit_bridge",
    "recipe_swaps",
    "suggest_selling_prices",
    "venue_price_levels",
    "weekly_ingredient_usage",
]


@running(EAGER_QUERIES, "empty")
def test_no_rows_in_no_rows_out(outcome):
    assert outcome.table.num_rows == 0


@running("threshold_sweep", "empty")
def test_sweep_keeps_its_grid(outcome):
    assert [row[2:] for row in outcome.rows] == [(0, 0, 0, 0, 0)] * 54
