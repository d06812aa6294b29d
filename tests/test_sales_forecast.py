"""Tests for the sales forecast, evaluated on held-out weeks."""

from collections import Counter
from datetime import timedelta

from pyspark.sql.functions import expr

from platewise import Tables
from platewise.models.sales_forecast import forecast_dish_sales
from tests.support.compare import assert_same_rows, running
from tests.support.plain import fold


def get_weekly_sales(outcome):
    venue_by_menu = {
        menu["menu_id"]: menu["venue_id"] for menu in outcome.stored("menus")
    }
    dish_names = {
        (dish["menu_id"], dish["row_no"]): fold(dish["dish_name"])
        for dish in outcome.stored("dishes")
    }
    reports = sorted(outcome.stored("dish_sales"), key=lambda sale: sale["reported_at"])
    latest_sales = {
        (sale["menu_id"], sale["row_no"], sale["week_start"]): sale["portions"] or 0
        for sale in reports
    }
    weekly_sales = Counter()
    for (menu_id, row_no, week), portions in latest_sales.items():
        if menu_id in venue_by_menu and dish_names.get((menu_id, row_no)):
            weekly_sales[
                venue_by_menu[menu_id], dish_names[menu_id, row_no], week
            ] += portions
    return weekly_sales, max(sale["week_start"] for sale in reports)


@running("forecast_dish_sales", "medium", "awkward")
def test_forecasts_four_weeks_for_each_recently_sold_dish(outcome):
    weekly_sales, last_week = get_weekly_sales(outcome)
    expected = {
        (
            venue_id,
            name,
            forecast_week,
            split,
            weekly_sales[venue_id, name, forecast_week] if split == "test" else None,
        )
        for split, origin in [
            ("future", last_week),
            ("test", last_week - timedelta(28)),
        ]
        for venue_id, name, week in weekly_sales
        if 0 <= (origin - week).days <= 27
        for forecast_week in (origin + timedelta(days) for days in (7, 14, 21, 28))
    }
    assert_same_rows([row[:-1] for row in outcome.rows], expected)
    assert all(0 <= row[-1] < float("inf") for row in outcome.rows)


@running("forecast_dish_sales", "medium")
def test_forecast_outperforms_naive_baseline(outcome):
    weekly_sales, last_week = get_weekly_sales(outcome)
    test_rows = [row for row in outcome.rows if row[3] == "test"]
    baseline_error = sum(
        abs(weekly_sales[*row[:2], last_week - timedelta(28)] - row[4])
        for row in test_rows
    )
    assert sum(abs(row[5] - row[4]) for row in test_rows) <= 0.9 * baseline_error


@running("forecast_dish_sales", "medium")
def test_held_out_sales_do_not_leak_into_test_forecasts(outcome, spark):
    tables = Tables(spark, outcome.data_dir)
    origin = get_weekly_sales(outcome)[1] - timedelta(28)
    tripled_df = tables.dish_sales.withColumn(
        "portions", expr(f"portions * if(week_start > DATE '{origin}', 3, 1)")
    )
    df = forecast_dish_sales(
        tripled_df.repartition(3), tables.dishes, tables.menus
    ).rows.where("split = 'test'")
    assert_same_rows(
        df.drop("actual_portions").collect(),
        [(*x[:4], x[5]) for x in outcome.rows if x[3] == "test"],
    )
