"""Write batch results as plain Parquet tables compatible with any Parquet reader."""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from platewise.folders import Folder
from platewise.functions.columns import quoted

# Archive directory for the output of previous runs. Parquet readers ignore names that start with an underscore.
REPLACED_MARKER = "_replaced"

_DATA_FILE_PATTERN = re.compile(r"part-.*\.parquet|_SUCCESS")


def publish_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return a DataFrame that reads the written data.

    Data is written to a hidden staging directory first, so a failed computation leaves the table unchanged. Existing
    data files are then archived in ``_replaced``, where they remain until manually deleted. Other files are untouched.
    """
    spark, run_id = df.sparkSession, uuid.uuid4().hex
    table_dir = Folder(spark, path)
    staging_dir = Folder(spark, f"{path}/_draft-{run_id}")
    try:
        df.write.parquet(
            f"{path}/_draft-{run_id}", partitionBy=list(partition_by) or None
        )
        partition_prefixes = tuple(f"{column}=" for column in partition_by)
        if existing := [
            name
            for name in table_dir.names()
            if _DATA_FILE_PATTERN.fullmatch(name) or name.startswith(partition_prefixes)
        ]:
            Folder(spark, f"{path}/{REPLACED_MARKER}/{run_id}").create()
        # Archive _SUCCESS first and publish it last, so a partial table is never marked complete.
        for name in sorted(existing, key=lambda name: name != "_SUCCESS"):
            table_dir.move(name, f"{path}/{REPLACED_MARKER}/{run_id}/{name}")
        for name in sorted(staging_dir.names(), key=lambda name: name == "_SUCCESS"):
            staging_dir.move(name, f"{path}/{name}")
    finally:
        staging_dir.remove()
    return (
        spark.read.schema(df.schema)
        .parquet(str(path))
        .selectExpr(*map(quoted, df.columns))
    )
