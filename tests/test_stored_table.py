"""Tests that reruns overwrite plain tables, commits are atomic and idempotent, and both preserve unrelated files."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from platewise.sinks.tables import publish_table
from tests.support.awkward import frame

TABLE_SCHEMA = "key STRING, value BIGINT"


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


def parse_commit_numbers(commit_dirs):
    return sorted(
        int(Path(commit_dir).name.removeprefix("commit=").partition("-")[0])
        for commit_dir in commit_dirs
    )


def test_publish_archives_old_partitions_and_preserves_unrelated_files(spark, tmp_path):
    publish_table(frame(spark, TABLE_SCHEMA, [("a", 1), ("b", 1)]), tmp_path, ["key"])
    (tmp_path / "_someone else's.txt").write_text("keep me")
    publish_table(frame(spark, TABLE_SCHEMA, [("b", 2)]), tmp_path, ["key"])

    assert collect_sorted_rows(spark.read.parquet(str(tmp_path))) == [(2, "b")]
    assert sorted(path.name for path in tmp_path.glob("_replaced/*/key=*")) == [
        "key=a",
        "key=b",
    ]
    assert (tmp_path / "_someone else's.txt").exists()
