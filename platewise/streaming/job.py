"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from platewise.scaling.checkpoints import Steps
from platewise.sinks.stored_table import StoredTable

PersistFn = Callable[[DataFrame], DataFrame]

# State for every dish ever seen outgrows the heap, so default to RocksDB unless the session overrides it.
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(
    spark: SparkSession, folder: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory with an explicit schema, reading up to ``max_files`` per micro-batch."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(str(folder))


class StreamingJob(ABC):
    """Applies each micro-batch to stored tables exactly once.

    Spark retries an incomplete batch with the same batch ID. A stored table skips IDs that it has
    already committed and can be read as of before that batch, so retries are idempotent.
    ``LAYOUTS`` holds the ``StoredTable`` options for each table that is not a plain append-only log.
    """

    LAYOUTS: ClassVar[dict[str, dict]] = {}
    OUTPUT_MODE: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self._tables: dict[str, StoredTable] = {}

    def start(
        self, *streams: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Process all available data and stop, or keep running at ``trigger_interval`` (e.g. ``"1 minute"``)."""
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.OUTPUT_MODE)
            .foreachBatch(self._run_batch)
        )
        return self.start_query(writer, "progress", trigger_interval)

    def start_query(
        self,
        writer: DataStreamWriter,
        checkpoint_name: str,
        trigger_interval: str | None,
    ) -> StreamingQuery:
        """Start a query that checkpoints its progress and state to the job's ``checkpoint_name`` subdirectory."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        with _use_default_settings(self.spark, _STATE_SETTINGS):
            return (
                writer.option("checkpointLocation", f"{self.folder}/{checkpoint_name}")
                .trigger(**trigger)
                .start()
            )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int, persist: PersistFn) -> None:
        """Commit a micro-batch. ``persist`` materializes an intermediate result for the duration of the batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed micro-batch."""

    def table(self, name: str) -> StoredTable:
        """Return the named table. The instance is reused across batches so it can track its own commits."""
        if name not in self._tables:
            self._tables[name] = StoredTable(
                self.spark, f"{self.folder}/{name}", **self.LAYOUTS.get(name, {})
            )
        return self._tables[name]

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch so stateful operators run only once and Spark has size statistics for join planning.
        with Steps(self.spark) as steps:
            self.apply(steps.store(batch), batch_id, steps.store)


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset keys. This suffices because a query copies the session config at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
