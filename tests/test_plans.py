"""Tests for the structure of the physical query plans."""

import re

import pytest

from platewise import Tables, analyze_dishes, schema
from platewise.plans.catalog import discover_queries
from tests.support.awkward import frame
from tests.support.metrics import get_plan_metrics

QUERIES = discover_queries()


def get_executed_plan(spark, data_dirs, query_name):
    return (
        QUERIES[query_name](spark, data_dirs["awkward"])
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


@pytest.fixture(scope="module")
def unbroadcast(spark):
    """Return a session with automatic broadcast joins disabled, so queries are planned as if all tables were large."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


@pytest.mark.parametrize(
    "name",
    [
        "dish_summary",
        "costed_lines",
        "report_rows",
        "threshold_sweep",
        "price_shock_exposure",
        "match_unknown_ingredients",
    ],
)
def test_plan_has_no_python_udf_cross_join_broadcast_or_single_partition(
    unbroadcast, data_dirs, name
):
    assert not re.search(
        "Python|Arrow|Cartesian|Broadcast|SinglePartition",
        get_executed_plan(unbroadcast, data_dirs, name),
    )


def test_menu_averages_prunes_unused_string_columns(unbroadcast, data_dirs):
    plan = get_executed_plan(unbroadcast, data_dirs, "menu_averages")
    assert [
        plan.count(f"/{table}.parquet") for table in ("dishes", "menus", "prices")
    ] == [2, 1, 1]
    assert not re.search("dish_name|notes|ingredient_4|file_name", plan)


def test_price_join_shuffles_only_lines_that_need_a_list_price(unbroadcast):
    recipe = (
        "Ragu",
        9.0,
        "Pasta",
        100.0,
        None,
        "Beef Mince",
        50.0,
        0.02,
        "Salt",
        None,
        None,
    )
    dishes_df = frame(
        unbroadcast,
        schema.DISHES_SCHEMA,
        [(menu_id, 1, *recipe) for menu_id in (1, 2, 3)],
    )
    menus_df = frame(
        unbroadcast,
        schema.MENUS_SCHEMA,
        [(1, 7, "with a list", 4), (2, 7, "without", None)],
    )
    analysis_df = analyze_dishes(
        dishes_df,
        frame(unbroadcast, schema.PRICES_SCHEMA, [(4, 1, "Pasta", 0.01)]),
        menus=menus_df,
    )

    assert sorted(dish.total_cost for dish in analysis_df.collect()) == [1.0, 1.0, 2.0]
    assert get_plan_metrics(
        analysis_df,
        r"Exchange .*price_list_id.*ingredient_key",
        "shuffleRecordsWritten",
    ) == [1]


def test_dish_co2e_does_not_read_cost_data(unbroadcast, data_dirs):
    assert not re.search(
        "prices.parquet|cost_per_g",
        get_executed_plan(unbroadcast, data_dirs, "dish_co2e"),
    )


def test_dish_margin_does_not_read_carbon_factors(unbroadcast, data_dirs):
    assert not re.search(
        "carbon_factors|Arborio|_factor",
        get_executed_plan(unbroadcast, data_dirs, "dish_margin"),
    )


def test_preview_applies_group_limit_before_shuffle(spark, data_dirs):
    _, pre_shuffle_plan = get_executed_plan(spark, data_dirs, "preview").split(
        "Exchange"
    )
    assert re.search(r"WindowGroupLimit .* 5, Partial", pre_shuffle_plan)


@pytest.mark.parametrize("n_rows", [10, 500_000, 2_000_000])
def test_dishes_plan_is_scan_only_regardless_of_size(spark, tmp_path, n_rows):
    dishes_df = spark.range(n_rows).selectExpr(
        "xxhash64(id) AS menu_id", "1L AS row_no"
    )
    dishes_df.write.parquet(f"{tmp_path}/dishes.parquet")
    assert (
        Tables(spark, tmp_path).dishes._jdf.queryExecution().optimizedPlan().nodeName()
        == "LogicalRelation"
    )
