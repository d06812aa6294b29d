"""Utilities for estimating DataFrame sizes and tuning partition counts and batch sizes."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_CPU_BOUND_BYTES_PER_TASK = 256 << 10
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_FILE_BATCH_BYTES = 2 << 20


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate used for join planning. For a materialized table, this is its file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small but CPU-intensive DataFrame that AQE would otherwise coalesce into a few partitions."""
    spark = df.sparkSession
    target_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimate_size_bytes(df) // _CPU_BOUND_BYTES_PER_TASK,
    )
    return df.repartition(min(target_partitions, get_shuffle_partitions(spark)), *keys)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to a few megabytes. By default, a batch may hold 10,000 whole files."""
    previous_value = spark.conf.get(_BATCH_BYTES_SETTING)
    spark.conf.set(_BATCH_BYTES_SETTING, str(_FILE_BATCH_BYTES))
    try:
        yield
    finally:
        # If another thread had already set the limit on entry, that thread restores the original value.
        if previous_value != str(_FILE_BATCH_BYTES):
            spark.conf.set(_BATCH_BYTES_SETTING, previous_value)
