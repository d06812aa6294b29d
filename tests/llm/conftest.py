"""Shared fixtures for the corpus operator tests."""

import os
import threading
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from platewise.scaling import checkpoints
from platewise.scaling.joins import SMALL_TABLE_SETTING
from platewise.scaling.ordered import HOT_GROUP_SETTING
from tests.llm.support import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    PAGES_SCHEMA,
)
from tests.support.awkward import make_arrow_table
from tests.support.metrics import get_plan_metrics

SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "benchmark": BENCHMARK_SCHEMA,
    "pages": PAGES_SCHEMA,
    "labels": LABELS_SCHEMA,
}


@pytest.fixture(scope="session")
def as_if_huge(spark):
    """Return a non-UTC session with broadcast joins disabled and a hot-key threshold of 12 rows."""
    session = spark.newSession()
    session.conf.set(SMALL_TABLE_SETTING, "0")
    session.conf.set(HOT_GROUP_SETTING, "12")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


@pytest.fixture
def corpus(tmp_path):
    """Return a function that writes named lists of rows as Parquet tables and returns their directory."""

    def write_tables(**tables):
        for name, schema in SCHEMAS.items():
            pq.write_table(
                make_arrow_table(schema, tables.get(name, [])),
                tmp_path / f"{name}.parquet",
            )
        return str(tmp_path)

    return write_tables


@pytest.fixture
def watch_steps(monkeypatch):
    """Return a function that collects ``get_plan_metrics`` values into a list for every subsequent checkpoint."""

    def capture_metrics(*metric_args):
        values, original_copy = [], checkpoints._copy

        def copy_with_metrics(df, *args):
            # Ignore queries running in background threads for other tests.
            if threading.current_thread() is threading.main_thread():
                df.collect()
                values.extend(get_plan_metrics(df, *metric_args))
            return original_copy(df, *args)

        monkeypatch.setattr(checkpoints, "_copy", copy_with_metrics)
        return values

    return capture_metrics


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set.")
    return Path(os.environ["TOKENIZER_DIR"])
