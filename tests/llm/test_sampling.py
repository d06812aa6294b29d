"""Tests for sampling model training data."""

from collections import Counter

import pytest

from platewise.llm.sampling import bounded_sample, sample_by_key
from platewise.scaling.checkpoints import Steps


def test_sample_is_bounded_stratified_and_independent_of_partitioning(spark):
    df = spark.range(20_000).selectExpr(
        "id", "CASE WHEN id < 5 THEN 'rare' WHEN id < 999 THEN 'b' ELSE 'a' END AS g"
    )
    sample = bounded_sample(df, 300, "g").collect()

    stratum_sizes = Counter(row.g for row in sample)
    assert (
        len(sample) <= 300
        and stratum_sizes["rare"] == 5
        and min(stratum_sizes["a"], stratum_sizes["b"]) >= 90
    )
    assert bounded_sample(df.repartition(3), 300, "g").collect() == sample


def test_sample_deduplicates_rows_and_rejects_too_many_strata(spark):
    assert bounded_sample(spark.range(50).selectExpr("id % 2 AS x"), 100).count() == 2
    with pytest.raises(ValueError, match="more than 256"):
        bounded_sample(spark.range(300), 10, "id")


def test_sample_by_key_does_not_collapse_to_single_partition(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(3_000).selectExpr(
        "least(id, 2000) AS key", "repeat(string(least(id, 2000)), 100) AS text"
    )
    with Steps(session) as steps:
        sample_df = sample_by_key(df, 200, steps)
        assert sample_df.columns == df.columns and len(sample_df.inputFiles()) > 1
        assert 100 < sample_df.distinct().count() == sample_df.count() <= 200
        assert sorted(sample_by_key(df.repartition(3), 200, steps).collect()) == sorted(
            sample_df.collect()
        )
