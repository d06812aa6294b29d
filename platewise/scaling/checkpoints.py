"""Checkpoints and intermediate tables on shared storage, where they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from platewise.folders import Folder

_NARROW_PLAN_NODES = {"Project", "Filter", "Generate", "SubqueryAlias", "Union"}
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="platewise-"))
    return sc.getCheckpointDir()


def new_checkpoint_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to truncate its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_if_needed(rows: DataFrame) -> DataFrame:
    """Checkpoint unless the plan is cheap to recompute: only scans and deterministic narrow transformations."""
    plan_nodes = [rows._jdf.queryExecution().analyzed()]
    for node in plan_nodes:
        children = node.children()
        if children.nonEmpty() and not (
            node.nodeName() in _NARROW_PLAN_NODES and node.deterministic()
        ):
            return checkpoint(rows)
        plan_nodes += map(children.apply, range(children.size()))
    return rows


def stored_copy(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing the DataFrame to Parquet and reading it back.

    Unlike a checkpoint, the copy has accurate size statistics. Iterative jobs need these: size estimates
    multiply at every join, so after a few iterations nothing would be under the broadcast threshold.
    """
    return _copy(rows, new_checkpoint_path(rows.sparkSession, "step"))


class Steps:
    """Context manager that stores a job's intermediate tables in a temporary directory, deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_checkpoint_path(spark, "passing")
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> "Steps":
        return self

    def __exit__(self, *exc_info: object) -> None:
        Folder(self._spark, self._folder).remove()

    def new_path(self) -> str:
        """Return a unique path under the temporary directory."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def store(self, rows: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Materialize ``rows`` like ``stored_copy``. Pass the previous iteration's table as ``replacing`` to delete it."""
        path = self.new_path()
        materialized = _copy(rows, path, self._spark)
        self._paths[materialized] = path
        if replacing is not None:
            self.retire(replacing)
        return materialized

    def retire(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``store``. They must not be read afterwards."""
        for table in tables:
            Folder(self._spark, self._paths.pop(table)).remove()


def _copy(rows: DataFrame, path: str, reader: SparkSession | None = None) -> DataFrame:
    # Shuffle files are not reused after the write, so clean them up without waiting for garbage collection.
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        rows.write.parquet(path)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)
