"""Join utilities for skewed keys."""

from collections.abc import Mapping, Sequence
from itertools import batched, chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from platewise.scaling.sizes import estimate_size_bytes, get_shuffle_partitions

# Size limits for ``is_broadcastable``. The session config overrides the row limit.
SMALL_TABLE_SETTING = "spark.platewise.smallTableRows"
SMALL_TABLE_ROWS = 500_000
_SMALL_TABLE_BYTES = 16 << 20

_KEY_BUCKETS, _KEY_RANGES = 4096, 16


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a materialized table is small enough to broadcast, by byte size and row count."""
    max_rows = int(
        table.sparkSession.conf.get(SMALL_TABLE_SETTING, str(SMALL_TABLE_ROWS))
    )
    return (
        estimate_size_bytes(table) <= _SMALL_TABLE_BYTES and table.count() <= max_rows
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Broadcast a small materialized table to avoid shuffling the join's large side. Return larger tables unchanged."""
    return broadcast(table) if is_broadcastable(table) else table


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "left",
) -> DataFrame:
    """Join ``right`` to ``left``, whose join keys may be arbitrarily skewed.

    ``on`` lists join keys common to both sides, or maps columns of ``left`` to columns of ``right``.
    Keys are compared with null-safe equality, and the right key columns are dropped from the result.

    No join hint is applied: Spark broadcasts ``right`` only if it is under the broadcast threshold,
    and otherwise adaptive query execution (AQE) splits skewed partitions. AQE skips that split when an
    adjacent aggregate reuses the join's shuffle. A null-safe comparison hashes its keys differently from
    any aggregate, so this join always has a shuffle of its own that can be split.
    """
    key_mapping = dict(on) if isinstance(on, Mapping) else {name: name for name in on}
    aliases = {right_key: f"_lookup_{right_key}" for right_key in key_mapping.values()}
    condition = " AND ".join(
        f"{left_key} <=> {aliases[right_key]}"
        for left_key, right_key in key_mapping.items()
    )
    joined = left.join(right.withColumnsRenamed(aliases), expr(condition), how)
    return joined if how in ("semi", "anti") else joined.drop(*aliases.values())


def rows_for(table: DataFrame, batch_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join a large materialized table to the keys in ``batch_df``, which should be cheap to read.

    A join alone would scan the full table for every batch. Pushing down a range filter on the
    first key lets the scan skip all files, row groups and pages outside those ranges.
    """
    return skew_safe_join(
        table.where(build_key_range_filter(batch_df, keys[0])),
        batch_df.selectExpr(*keys).distinct(),
        keys,
        "semi",
    )


def build_key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a range predicate covering all non-null values of ``key``. For integer keys, exclude the widest gaps
    so that a single outlier, such as a late-arriving key, does not force a full scan.
    """
    min_key, max_key = df.selectExpr(f"min({key})", f"max({key})").first()
    if not isinstance(min_key, int):
        return col(key).between(min_key, max_key)
    bucket_width = (max_key - min_key) // _KEY_BUCKETS + 1
    by_bucket = df.where(f"{key} IS NOT NULL").groupBy(
        expr(f"{key} DIV {bucket_width}")
    )
    buckets = sorted(row[1:] for row in by_bucket.agg(F.min(key), F.max(key)).collect())
    gaps = [
        (prev[1], curr[0]) for prev, curr in pairwise(buckets) if curr[0] - prev[1] > 1
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _KEY_RANGES - 1]
    bounds = sorted([min_key, *chain(*widest_gaps), max_key])
    return expr(
        " OR ".join(
            f"({key} >= {low} AND {key} <= {high})" for low, high in batched(bounds, 2)
        )
    )


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, right_count: str, tile_rows: int = 256
) -> DataFrame:
    """Perform a salted inner join for keys whose output, rather than input, may be too large for one task.

    ``right_count`` is a column on both sides with the number of right rows per key. Right rows are salted
    into tiles of about ``tile_rows`` rows, and left rows are replicated for each tile. The partition count
    is fixed because AQE would otherwise coalesce the partitions based on input size.
    """
    n_tiles_sql = f"ceil({right_count} / {tile_rows})"
    join_keys = [key, "_tile"]
    salted_right = right.selectExpr(
        f"* EXCEPT ({right_count})", f"pmod(xxhash64(*), {n_tiles_sql}) AS _tile"
    )
    replicated_left = left.selectExpr(
        f"* EXCEPT ({right_count})",
        f"explode(sequence(0L, {n_tiles_sql} - 1)) AS _tile",
    )
    n_partitions = get_shuffle_partitions(left.sparkSession)
    return (
        replicated_left.repartition(n_partitions, *join_keys)
        .join(
            salted_right.repartition(n_partitions, *join_keys).hint("merge"), join_keys
        )
        .drop("_tile")
    )
