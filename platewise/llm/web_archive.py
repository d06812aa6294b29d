"""WARC storage for web pages, with a global capture index sorted by URL key and timestamp.

Pages are written from their current partitions. Each WARC file produces a small, locally sorted run of index lines,
and an external merge sort combines the runs into the index. An archive directory contains ``warc/*.warc.gz`` and
``index``, which is written last and is the source of truth for which files belong to the archive.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from platewise.folders import Folder
from platewise.functions.columns import aliased_columns
from platewise.llm.batches import batch_by_size
from platewise.llm.expressions import unique_column_name
from platewise.llm.packs import read_byte_ranges, create_output_dir, write_pack
from platewise.llm.run_merge import (
    BLOCK_LINES,
    BLOCKS_SCHEMA,
    FAN_IN,
    merge_runs,
    read_lines,
    write_run,
)
from platewise.llm.warc_records import (
    decode_record,
    encode_record,
    format_index_line,
    url_key,
)
from platewise.scaling.checkpoints import Steps
from platewise.scaling.joins import broadcast_if_small, skew_safe_join
from platewise.scaling.sizes import get_shuffle_partitions

MIN_REVISIT_BYTES = 1000

_FILE_BYTES = 64 << 20
_BATCH_BYTES = 8 << 20
_INDEX_RANGE_BYTES = 256 << 10
_LOCATION_SCHEMA = (
    "url STRING, digest STRING, file STRING, offset BIGINT, length BIGINT"
)
_RECORD_FIELDS = {
    "page_id": ("BIGINT", pa.int64()),
    "record_type": ("STRING", pa.string()),
    "record_id": ("STRING", pa.string()),
    "refers_to_record": ("STRING", pa.string()),
    "payload": ("BINARY", pa.binary()),
}


class WebArchive:
    """Reads and writes the WARC archive in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._uri = Folder(spark, folder).uri().rstrip("/")

    def write(
        self,
        pages: DataFrame,
        captured_at: str = "NULL",
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
        level: int = 1,
        fan_in: int = FAN_IN,
        block_lines: int = BLOCK_LINES,
    ) -> None:
        """Write one record per row of ``page_id``, ``url`` and ``html``, then the index. The folder must be unused.

        ``captured_at`` is a column name or SQL expression for the fetch time; nulls default to the Unix epoch.
        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest id becomes a
        response record and the others become revisits of it. All rows tied for the largest id, including duplicates,
        are responses, and null ids rank lowest. Null HTML is stored as empty, a null URL becomes ``about:blank``,
        and empty input produces an empty archive. Other columns are ignored.
        """
        epoch_seconds = f"coalesce(unix_seconds(timestamp({captured_at})), 0)"
        utc_timestamp = (
            f"timestampadd(SECOND, {epoch_seconds}, TIMESTAMP_NTZ '1970-01-01')"
        )
        warc_date = f"concat(replace(string({utc_timestamp}), ' ', 'T'), 'Z')"
        captures = pages.selectExpr(
            f"named_struct('page_id', bigint(page_id), 'url', string(url), 'date', {warc_date}) AS capture",
            "binary(coalesce(html, '')) AS payload",
        ).selectExpr("*", "sha1(payload) AS digest")
        dedup_groups = captures.where(
            f"length(payload) >= {min_revisit_bytes}"
        ).groupBy("digest")
        originals = (
            dedup_groups.agg(*aliased_columns(original="max(capture)", n="count(*)"))
            .where("n > 1")
            .drop("n")
        )

        create_output_dir(self.spark, self.folder)
        warc_uri = create_output_dir(self.spark, f"{self.folder}/warc")
        with Steps(self.spark) as steps:
            runs_uri = create_output_dir(self.spark, steps.new_path())
            records = captures.join(
                broadcast_if_small(steps.store(originals)), "digest", "left"
            )
            records = records.withColumn(
                "original",
                expr("if(original.page_id <=> capture.page_id, NULL, original)"),
            )
            blocks = records.mapInArrow(
                lambda batches: _write_warc_files(
                    batches, warc_uri, runs_uri, level, block_lines
                ),
                BLOCKS_SCHEMA,
            )
            merge_runs(
                steps.store(blocks),
                runs_uri,
                f"{self.folder}/index",
                fan_in,
                block_lines,
            )

    def captures(self, url: str | None = None) -> DataFrame:
        """Read the index: 0-based ``position``, ``url_key``, ``timestamp``, ``url``, ``digest`` and record location.

        If ``url`` is given, only blocks whose range covers its URL key are read, and only its captures are returned.
        """
        blocks = self.spark.read.parquet(f"{self.folder}/index/blocks")
        if url is not None:
            key = url_key(url).encode()
            blocks = blocks.where(
                (col("last") >= lit(key + b" ")) & (col("first") < lit(key + b"!"))
            )
        lines = read_lines(blocks, f"{self._uri}/index/lines").selectExpr(
            "position", "split(line, ' ', 3) AS parts"
        )
        fields = (
            "parts[0] AS url_key",
            "parts[1] AS timestamp",
            f"inline(array(from_json(parts[2], '{_LOCATION_SCHEMA}')))",
        )
        captures = lines.selectExpr("position", *fields)
        return (
            captures if url is None else captures.where(col("url_key") == url_key(url))
        )

    def with_records(self, captures: DataFrame) -> DataFrame:
        """Fetch each capture's record and add ``page_id``, ``record_type``, ``record_id``, and either ``payload``
        (responses) or ``refers_to_record`` (revisits). Existing columns with these names are replaced.
        """
        captures = captures.drop(*_RECORD_FIELDS)
        warc_uri = f"{self._uri}/warc"

        def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                records = map(decode_record, read_byte_ranges(warc_uri, batch))
                remaining = batch
                for chunk in batch_by_size(
                    records, lambda record: len(record["payload"] or b""), _BATCH_BYTES
                ):
                    output = remaining[: len(chunk)]
                    remaining = remaining[len(chunk) :]
                    for name, (_, arrow_type) in _RECORD_FIELDS.items():
                        output = output.append_column(
                            name,
                            pa.array([record[name] for record in chunk], arrow_type),
                        )
                    yield output

        schema_df = captures.selectExpr(
            "*",
            *(
                f"CAST(NULL AS {sql_type}) AS {name}"
                for name, (sql_type, _) in _RECORD_FIELDS.items()
            ),
        )
        partitioned = captures.repartition(
            get_shuffle_partitions(self.spark),
            "file",
            expr(f"offset DIV {_INDEX_RANGE_BYTES}"),
        )
        return partitioned.sortWithinPartitions("file", "offset").mapInArrow(
            read_records, schema_df.schema
        )


def with_capture_history(captures: DataFrame) -> DataFrame:
    """Add ``capture_no``, the 1-based sequence number within each URL key, and the key's total ``n_captures``.

    A key's captures are contiguous in the index, so only their first position is needed and no sort is required,
    however many there are. Other columns pass through unless an output column has the same name.
    """
    captures, start_col = captures.drop("capture_no", "n_captures"), unique_column_name(
        captures, "begin"
    )
    key_stats = captures.groupBy("url_key").agg(
        F.min("position").alias(start_col), *aliased_columns(n_captures="count(*)")
    )
    numbered = skew_safe_join(captures, key_stats, ["url_key"]).selectExpr(
        "*", f"position - {start_col} + 1 AS capture_no"
    )
    return numbered.drop(start_col)


def _write_warc_files(
    batches: Iterator[pa.RecordBatch],
    warc_uri: str,
    runs_uri: str,
    level: int,
    block_lines: int,
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for start in range(0, len(batch), 64)
        for row in batch.slice(start, 64).to_pylist()
    )
    records = (
        (row["capture"], row["digest"], encode_record(**row, level=level))
        for row in rows
    )
    for part, chunk in enumerate(
        batch_by_size(records, lambda record: len(record[2]) + 1000, _FILE_BYTES)
    ):
        name_template = f"{TaskContext.get().partitionId():07d}-{part:04d}-{{}}.warc.gz"
        file = write_pack(warc_uri, name_template, [member for *_, member in chunk])
        lines = []
        offset = 0
        for capture, digest, member in chunk:
            lines.append(
                format_index_line(
                    capture, digest=digest, file=file, offset=offset, length=len(member)
                )
            )
            offset += len(member)
        yield write_run(runs_uri, sorted(lines), file, block_lines)
