"""Distributed external merge of sorted runs of lines.

Runs are stored as files of small compressed blocks. Spark shuffles only the block index, which holds each block's
first and last line. Each pass assigns runs to merge groups and splits each group into key ranges with equal block
counts. A task merges each range with a loser tree, holding one block per run in memory. Each group produces one
run. Lines must be distinct so that a common prefix cannot skew a range.
"""

import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, dropwhile, groupby, takewhile
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from platewise.functions.columns import aliased_columns
from platewise.llm.batches import start_offsets
from platewise.llm.packs import read_byte_ranges, create_output_dir, write_pack
from platewise.scaling.checkpoints import Steps
from platewise.scaling.joins import skew_safe_join
from platewise.scaling.ordered import build_ordered_groups, running_sum
from platewise.scaling.sizes import get_shuffle_partitions

FAN_IN = 64
BLOCK_LINES = 512
BLOCKS_SCHEMA = "run STRING, file STRING, offset BIGINT, length BIGINT, n_lines BIGINT, first BINARY, last BINARY"


def write_run(
    dir_uri: str,
    lines: Iterable[bytes],
    run_id: str,
    lines_per_block: int = BLOCK_LINES,
) -> pa.RecordBatch:
    """Write sorted, non-empty ``lines`` as one file of run ``run_id`` and return its block index rows."""
    chunks = batched(lines, lines_per_block)
    blocks = [
        (zlib.compress(b"\n".join(chunk), 1), len(chunk), chunk[0], chunk[-1])
        for chunk in chunks
    ]
    payloads, n_lines, first_lines, last_lines = map(list, zip(*blocks))
    file = write_pack(dir_uri, "lines-{}.zlib", payloads)
    lengths = np.array([len(block) for block in payloads])
    locations = {
        "file": [file] * len(blocks),
        "offset": start_offsets(lengths),
        "length": lengths,
    }
    return pa.record_batch(
        {
            "run": [run_id] * len(blocks),
            **locations,
            "n_lines": n_lines,
            "first": first_lines,
            "last": last_lines,
        }
    )


def merge_runs(
    blocks_df: DataFrame,
    runs_uri: str,
    output_dir: str,
    fan_in: int = FAN_IN,
    lines_per_block: int = BLOCK_LINES,
) -> None:
    """Merge the runs in the materialized block index ``blocks_df`` into one run, about ``fan_in`` at a time.

    Writes data files to ``output_dir/lines`` and their index to ``output_dir/blocks``. The index column ``n_before``
    is the number of lines preceding each block.
    """
    if fan_in < 2:
        raise ValueError("A merge needs to take at least two runs at a time.")
    spark = blocks_df.sparkSession
    n_runs = blocks_df.select("run").distinct().count()
    with Steps(spark) as steps:
        while True:
            n_runs = max(1, ceil(n_runs / fan_in))
            merged_uri = create_output_dir(
                spark, f"{output_dir}/lines" if n_runs == 1 else steps.new_path()
            )
            grouped_df = blocks_df.selectExpr(
                "*", f"pmod(xxhash64(run), {n_runs}) AS merge_group"
            )
            # A range reads up to one extra block per run, so size it as a multiple of the fan-in to amortize that.
            ranges_df = _compute_key_ranges(grouped_df, 2 * fan_in, steps)
            blocks_df, runs_uri = (
                steps.store(
                    _merge_ranges(ranges_df, runs_uri, merged_uri, lines_per_block)
                ),
                merged_uri,
            )
            if n_runs == 1:
                break
        cumulative_df = (
            build_ordered_groups(blocks_df, ["run"], ["first"])
            .add(n_so_far=running_sum("n_lines"))
            .rows()
        )
        cumulative_df.selectExpr(
            "* EXCEPT (n_so_far)", "n_so_far - n_lines AS n_before"
        ).write.parquet(f"{output_dir}/blocks")


def read_lines(blocks_df: DataFrame, lines_uri: str) -> DataFrame:
    """Read each ``line`` in the given blocks of a merged run, with its zero-based ``position`` in the full run."""

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 32):
                chunk = batch.slice(start, 32)
                texts = [
                    zlib.decompress(block).decode()
                    for block in read_byte_ranges(lines_uri, chunk)
                ]
                yield pa.record_batch({"n_before": chunk["n_before"], "text": texts})

    locations_df = blocks_df.select("file", "offset", "length", "n_before")
    locations_df = locations_df.repartition(
        get_shuffle_partitions(blocks_df.sparkSession), "file", "offset"
    )
    texts_df = locations_df.sortWithinPartitions("file", "offset").mapInArrow(
        read_blocks, "n_before BIGINT, text STRING"
    )
    lines_df = texts_df.selectExpr(
        "n_before", "posexplode(split(text, '\\n')) AS (place, line)"
    )
    return lines_df.selectExpr("n_before + place AS position", "line")


def loser_tree_merge(runs: Sequence[Iterator[bytes]]) -> Iterator[bytes]:
    """Merge one or more sorted runs, using about log2(len(runs)) comparisons per line.

    The runs are the leaves of a tournament tree whose internal nodes store the loser of each comparison. When the
    winning run advances, only the comparisons on its path to the root are repeated. An exhausted run always loses.
    """
    n_runs = len(runs)
    heads = [next(run, None) for run in runs]

    def precedes(i: int, j: int) -> bool:
        return heads[j] is None or heads[i] is not None and heads[i] < heads[j]

    winners = [0] * n_runs + list(range(n_runs))
    losers = [0] * n_runs
    for node in range(n_runs - 1, 0, -1):
        left, right = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )

    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        node = (n_runs + winner) // 2
        while node:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def _compute_key_ranges(
    blocks_df: DataFrame, blocks_per_range: int, steps: Steps
) -> DataFrame:
    """Split each merge group into key ranges [``lower``, ``upper``) and list the ``blocks`` that overlap each range.

    A new range starts every ``blocks_per_range`` blocks, at that block's first line. Each range overlaps at most one
    additional block per run.
    """
    endpoints_df = blocks_df.selectExpr(
        "merge_group",
        "struct(run, first, file, offset, length) AS block",
        "stack(2, first, false, last, true) AS (line, is_last)",
    )
    endpoints_df = build_ordered_groups(
        endpoints_df, ["merge_group"], ["line", "is_last"]
    ).add(n_begun=running_sum("int(NOT is_last)"))
    endpoints_df = steps.store(
        endpoints_df.rows().selectExpr(
            "*", f"(n_begun - 1) DIV {blocks_per_range} AS number"
        )
    )

    range_keys = ["merge_group", "number"]
    overlaps_df = endpoints_df.groupBy("merge_group", "block").agg(
        *aliased_columns(numbers="sequence(min(number), max(number))")
    )
    overlaps_df = overlaps_df.selectExpr(
        "merge_group", "block", "explode(numbers) AS number"
    )
    ranges_df = overlaps_df.groupBy(*range_keys).agg(
        *aliased_columns(blocks="sort_array(collect_list(block))")
    )
    boundaries_df = endpoints_df.where(
        f"NOT is_last AND (n_begun - 1) % {blocks_per_range} = 0"
    )
    ranges_df = skew_safe_join(
        ranges_df, boundaries_df.selectExpr(*range_keys, "line AS lower"), range_keys
    )
    return skew_safe_join(
        ranges_df,
        boundaries_df.selectExpr(
            "merge_group", "number - 1 AS number", "line AS upper"
        ),
        range_keys,
    )


def _merge_ranges(
    ranges_df: DataFrame, runs_uri: str, merged_uri: str, lines_per_block: int
) -> DataFrame:
    def iter_lines_in_range(
        blocks: list[dict], lower: bytes, upper: bytes | None
    ) -> Iterator[bytes]:
        payloads = (
            payload
            for block in blocks
            for payload in read_byte_ranges(
                runs_uri, pa.RecordBatch.from_pylist([block])
            )
        )
        lines = (
            line
            for payload in payloads
            for line in zlib.decompress(payload).split(b"\n")
        )
        return takewhile(
            lambda line: upper is None or line < upper,
            dropwhile(lambda line: line < lower, lines),
        )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key_range in (row for batch in batches for row in batch.to_pylist()):
            blocks_by_run = groupby(key_range["blocks"], itemgetter("run"))
            runs = [
                iter_lines_in_range(
                    list(blocks), key_range["lower"], key_range["upper"]
                )
                for _, blocks in blocks_by_run
            ]
            yield write_run(
                merged_uri,
                loser_tree_merge(runs),
                str(key_range["merge_group"]),
                lines_per_block,
            )

    # Each range is a small row but expensive to process, so fix the partition count to prevent AQE coalescing.
    repartitioned_df = ranges_df.repartition(
        get_shuffle_partitions(ranges_df.sparkSession), "merge_group", "number"
    )
    return repartitioned_df.mapInArrow(merge_partition, BLOCKS_SCHEMA)
