"""Bootstrap confidence intervals for the means of repeated dish names.

Each group is hash-partitioned into shards of a few hundred values; most groups fit in one. Each
shard is resampled independently, and the shard sums are added to form the group's resample. Resampling
within shards narrows a large group's interval by about 0.1%, far less than the Monte Carlo error of
1,000 resamples. Values are integer hundredths and seeds depend only on the data, so the result is
deterministic under any partitioning.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, posexplode

from platewise.functions.columns import aliased_columns
from platewise.functions.rounding import to_hundredths, mean_of_hundredths
from platewise.operators.rankings import METRICS
from platewise.scaling.checkpoints import checkpoint_if_needed
from platewise.scaling.joins import skew_safe_join
from platewise.schema import DISH_KEY

_DISH_NAME_KEY = ["menu_id", "dish_name"]
_GROUP_KEY = ["menu_id", "metric", "dish_name", "n"]
_CI_QUANTILES = (0.025, 0.975)


def mean_ci_by_dish_name(
    analysis: DataFrame,
    metrics: Sequence[str] = METRICS,
    n_boot: int = 1000,
    seed: int = 0,
    shard_size: int = 512,
) -> DataFrame:
    """Compute the 95% confidence interval of the mean for each menu, metric and dish name with at least two values."""
    dishes = checkpoint_if_needed(
        analysis.where("dish_name IS NOT NULL").selectExpr(
            *DISH_KEY, "dish_name", *metrics
        )
    )
    group_sizes = dishes.groupBy(*_DISH_NAME_KEY).agg(
        *aliased_columns(
            n_dishes="count(*)", **{f"n_{m}": f"count({m})" for m in metrics}
        )
    )
    stack_args = ", ".join(
        f"'{metric}', n_{metric}, {to_hundredths(metric)}" for metric in metrics
    )
    values = skew_safe_join(
        dishes, group_sizes.where("n_dishes >= 2"), _DISH_NAME_KEY, "inner"
    ).selectExpr(
        *_DISH_NAME_KEY,
        "row_no",
        f"stack({len(metrics)}, {stack_args}) AS (metric, n, value)",
    )
    shards = (
        values.where("n >= 2 AND value IS NOT NULL")
        .groupBy(
            *_GROUP_KEY,
            *aliased_columns(shard=f"pmod(xxhash64(row_no), ceil(n / {shard_size}))"),
        )
        .agg(
            *aliased_columns(
                total="sum(value)",
                sample="sort_array(collect_list(value))",
                is_whole="count(*) = n",
            )
        )
    )
    partial_sums = shards.select(
        *_GROUP_KEY,
        "total",
        "is_whole",
        posexplode(_bootstrap_sums(n_boot, seed)).alias("resample", "part"),
    )
    resamples = partial_sums.groupBy(*_GROUP_KEY, "is_whole", "resample").agg(
        *aliased_columns(total="sum(total)", drawn="sum(part)")
    )
    bounds_expr = f"if(is_whole, array(min(drawn), max(drawn)), percentile(drawn, array{_CI_QUANTILES}))"
    return (
        resamples.groupBy(*_GROUP_KEY, "is_whole")
        .agg(*aliased_columns(total="max(total)", bounds=bounds_expr))
        .selectExpr(
            *_GROUP_KEY,
            f"{mean_of_hundredths('total', 'n')} AS mean",
            f"{mean_of_hundredths('bounds[0]', 'n')} AS ci_low",
            f"{mean_of_hundredths('bounds[1]', 'n')} AS ci_high",
        )
    )


def _bootstrap_sums(n_boot: int, seed: int) -> Column:
    """Return each shard's bootstrap resample sums, or only their two CI quantiles if the group has a single shard.

    A resample is a vector of multinomial counts, one per value. Shards with the same size and ID share these counts,
    so a batch needs only one matrix multiplication per distinct (size, shard ID, ``is_whole``) key.
    """

    @arrow_udf("array<double>")
    def resample(
        samples: pa.Array, shard_ids: pa.Array, is_whole: pa.Array
    ) -> pa.Array:
        unique_keys, key_indices = np.unique(
            np.c_[samples.value_lengths(), shard_ids, is_whole],
            axis=0,
            return_inverse=True,
        )
        results = []
        for key_index, (size, shard_id, is_single_shard) in enumerate(unique_keys):
            values = (
                samples.filter(key_indices == key_index)
                .flatten()
                .to_numpy()
                .reshape(-1, size)
            )
            draw_counts = np.random.default_rng([seed, size, shard_id]).multinomial(
                size, np.full(size, 1 / size), n_boot
            )
            sums = values @ draw_counts.T
            sums = (
                np.quantile(sums, _CI_QUANTILES, axis=1).T if is_single_shard else sums
            )
            results.append(
                pa.FixedSizeListArray.from_arrays(sums.ravel(), sums.shape[1]).cast(
                    pa.list_(pa.float64())
                )
            )
        return pa.concat_arrays(results).take(
            np.argsort(np.argsort(key_indices, kind="stable"))
        )

    return resample("sample", "shard", "is_whole")
