"""Tests for the correctness and skew handling of the scaling utilities."""

import random
from itertools import accumulate
from types import SimpleNamespace

import pytest

from platewise.folders import Folder
from platewise.scaling import components, ordered
from platewise.scaling.checkpoints import (
    Steps,
    checkpoint_if_needed,
    get_checkpoint_dir,
)
from platewise.scaling.distributions import compute_lower_median
from platewise.scaling.joins import (
    SMALL_TABLE_SETTING,
    is_broadcastable,
    skew_safe_join,
    rows_for,
    tiled_join,
)
from tests.support import plain
from tests.support.awkward import frame


@pytest.fixture(scope="module")
def series():
    rng = random.Random(1)
    keys = [None] * 40 + ["hot"] * 200 + [f"cold {i % 15}" for i in range(70)]
    return [
        (key, row_id, rng.randrange(6), rng.choice([None] * 25 + [-3, 2, 9]))
        for row_id, key in enumerate(keys)
    ]


def test_sliced_windows_match_unsliced_windows(strained, series):
    df = frame(strained, "key STRING, id BIGINT, grade BIGINT, value BIGINT", series)
    groups = ordered.build_ordered_groups(df, ["key"], ["grade DESC", "id"]).add(
        place=ordered.row_number(),
        so_far=ordered.running_sum("id"),
        total=ordered.group_sum("id"),
        least=ordered.running_min("value"),
        most=ordered.preceding_max("value"),
        known=ordered.last_non_null("value"),
        before=ordered.lag("id"),
        after=ordered.lead("id"),
    )
    assert (
        max(
            row["count"]
            for row in groups.sliced.groupBy("key", "_slice").count().collect()
        )
        < 70
    )

    records = groups.rows().toArrow().to_pylist()
    assert len(records) == len(series)
    for group in plain.group_records(records, "key").values():
        group.sort(key=lambda row: (-row["grade"], row["id"]))
        ids = [row["id"] for row in group]
        assert [row["place"] for row in group] == list(range(1, len(group) + 1))
        assert [(row["so_far"], row["total"]) for row in group] == [
            (total, sum(ids)) for total in accumulate(ids)
        ]
        assert [(row["before"], row["after"]) for row in group] == list(
            zip([None, *ids], [*ids[1:], None])
        )
        seen = []
        for row in group:
            assert row["most"] == max(seen, default=None)
            seen += [] if row["value"] is None else [row["value"]]
            assert (row["least"], row["known"]) == (
                (min(seen), seen[-1]) if seen else (None, None)
            )


def test_lower_median(strained):
    values = (
        [("even", n) for n in (4, 1, 3, 2, None)]
        + [("odd", n % 7) for n in range(21)]
        + [("none", None)]
    )
    medians_df = compute_lower_median(
        frame(strained, "key STRING, value BIGINT", values), ["key"], "value"
    )
    assert sorted(map(tuple, medians_df.collect())) == [("even", 2, 4), ("odd", 3, 21)]


def test_skew_safe_join_allows_aqe_skew_handling_between_aggregations(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 10 = 0, id, 1) AS key", "xxhash64(id) AS value"
    )
    totals_df = (
        skew_safe_join(df, df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .max("value", "count")
    )

    assert len(totals_df.collect()) == 6001
    assert "skew=true" in totals_df._jdf.queryExecution().executedPlan().toString()


def test_batch_key_ranges_are_pushed_down_to_scan(spark, tmp_path):
    spark.range(100).write.parquet(str(tmp_path / "table"))
    table_df = spark.read.parquet(str(tmp_path / "table"))
    matched_df = rows_for(
        table_df, frame(spark, "id BIGINT", [(40,), (42,), (42,), (None,)]), ["id"]
    )

    assert sorted(row.id for row in matched_df.collect()) == [40, 42]
    plan = matched_df._jdf.queryExecution().executedPlan().toString()
    assert "Or(And(GreaterThanOrEqual(id,40),LessThanOrEqual(id,40)),And(" in plan
    assert rows_for(table_df, spark.range(0), ["id"]).isEmpty()


def test_tiled_join_returns_each_pair_once(spark):
    left_df = spark.range(6).selectExpr("id % 2 AS key", "id AS a", "20L AS n")
    right_df = spark.range(40).selectExpr("id % 2 AS key", "id AS b", "20L AS n")
    pairs = (
        tiled_join(left_df, right_df, "key", "n", tile_rows=3)
        .select("a", "b")
        .collect()
    )
    assert sorted(map(tuple, pairs)) == [
        (a, b) for a in range(6) for b in range(40) if a % 2 == b % 2
    ]


def test_connected_components_of_long_chain_and_star_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    nodes = random.Random(2).sample(range(-500, 500), 400)
    edges = [
        *zip(nodes[:149], nodes[1:150]),
        *((nodes[150], node) for node in nodes[150:300]),
        *zip(nodes[300:340], nodes[340:]),
    ]

    labelled_df = components.with_component(
        frame(session, "id BIGINT", [(node,) for node in nodes]),
        "id",
        frame(session, "a BIGINT, b BIGINT", edges),
        "root",
    )
    assert dict(labelled_df.collect()) == {
        node: min(component)
        for node, component in plain.find_connected_components(nodes, edges).items()
    }


def test_only_derived_dataframes_are_checkpointed(spark, data_dirs):
    scan_df = (
        spark.read.parquet(f"{data_dirs['small']}/menus.parquet")
        .where("venue_id > 0")
        .select("venue_id")
    )
    assert checkpoint_if_needed(scan_df) is scan_df
    assert checkpoint_if_needed(scan_df.distinct()).inputFiles() == []
    assert checkpoint_if_needed(scan_df.where("rand() < 0.5")).inputFiles() == []


def test_steps_delete_replaced_tables_and_clean_up_on_exit(spark):
    with Steps(spark) as steps:
        first_df = steps.store(spark.range(3))
        second_df = steps.store(first_df.union(first_df), replacing=first_df)
        assert second_df.count() == 6
        assert spark.conf.get("spark.checkpoint.dir") in second_df.inputFiles()[0]
        assert not Folder(spark, first_df.inputFiles()[0]).exists()
    assert not Folder(spark, second_df.inputFiles()[0]).exists()


def test_is_broadcastable_uses_actual_row_count(spark):
    session = spark.newSession()
    session.conf.set(SMALL_TABLE_SETTING, "3")
    with Steps(session) as steps:
        assert [is_broadcastable(steps.store(session.range(n))) for n in (3, 4)] == [
            True,
            False,
        ]


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
