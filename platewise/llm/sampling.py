"""Bounded-size sampling for model training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, create_map, expr, lit

from platewise.functions.columns import quoted
from platewise.llm.expressions import uniform, unique_column_name
from platewise.scaling.checkpoints import Steps

MAX_STRATA = 256
_OVERSAMPLING_FACTOR = 1.2


def bounded_sample(df: DataFrame, limit: int, stratum_expr: str = "'all'") -> DataFrame:
    """Return a deterministic sample of at most ``limit`` distinct rows, balanced across ``stratum_expr`` values.

    Strata must be non-null. They are counted first so each task can filter its rows locally, which keeps the amount
    of shuffled data independent of table size. A single task sorts the sample, so use ``sample_by_key`` for large
    rows such as full documents.
    """
    stratum_counts = (
        df.groupBy(expr(stratum_expr)).count().limit(MAX_STRATA + 1).collect()
    )
    if len(stratum_counts) > MAX_STRATA:
        raise ValueError(f"{stratum_expr} has more than {MAX_STRATA} different values.")
    if not stratum_counts:
        return df.limit(0)
    inverse_rates = create_map(
        *(
            lit(x)
            for value, count in stratum_counts
            for x in (value, count * len(stratum_counts) / limit)
        )
    )
    priority = (
        expr(uniform(*map(quoted, df.columns))) * inverse_rates[expr(stratum_expr)]
    )
    return (
        df.where(priority < _OVERSAMPLING_FACTOR)
        .distinct()
        .orderBy(priority)
        .limit(limit)
    )


def sample_by_key(
    df: DataFrame, limit: int, steps: Steps, stratum_expr: str = "'all'"
) -> DataFrame:
    """Materialize a ``bounded_sample`` of arbitrarily large rows by sampling row hashes and semi-joining on them."""
    key_col = unique_column_name(df, "key")
    keyed_df = df.selectExpr("*", f"xxhash64(*) AS {key_col}")
    sampled_keys_df = bounded_sample(
        keyed_df.selectExpr(key_col, f"{stratum_expr} AS stratum"), limit, "stratum"
    ).select(key_col)
    return steps.store(
        keyed_df.join(broadcast(sampled_keys_df), key_col, "semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )
