"""Mix data sources to target weights with Pareto order sampling, using only DataFrame operations.

A source's target word count is first filled with full copies of all its documents. The remainder is converted to an
inclusion probability per document, and documents whose probability reaches 1 always get an extra copy. The others are
stratified by size, and each stratum's sample size n is fixed before sampling. Its documents are then ranked by random
odds divided by inclusion odds, and exactly the n lowest are selected (Rosén, "On sampling with probability
proportional to size", 1997). Any such sample has approximately the planned word count.

The result is one rank cutoff per stratum. The cutoff is enough to decide whether a document is selected, so the
texts are never sorted, and are shuffled only if there are too many sources to broadcast.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from platewise.functions.columns import double, literal, aliased_columns
from platewise.llm.expressions import (
    TEXT,
    WORD,
    count_matches,
    let,
    uniform,
    unique_column_name,
)
from platewise.scaling.checkpoints import Steps, stored_copy
from platewise.scaling.joins import broadcast_if_small, skew_safe_join
from platewise.scaling.ordered import (
    group_sum,
    build_ordered_groups,
    row_number,
    running_sum,
)


@dataclass(frozen=True)
class MixtureConfig:
    """Target composition and sampling settings for a data mixture.

    ``weights`` maps sources to weights, with 0 for unlisted sources; a sequence is assigned round-robin to the
    sources in code point order, nulls last. The total budget is ``scale`` times the corpus word count. Each source is
    capped at ``max_copies`` times its size, and the excess is redistributed to the others by weight.

    Inclusion probabilities are proportional to document size raised to ``length_power``: 0 makes them uniform, and
    higher values always select very long documents, which reduces the variance of the total. ``strata_per_doubling``
    is the number of strata per doubling of document size: higher values bring a source's word count closer to its
    target, but leave fewer documents in each stratum.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_copies: int = 2
    length_power: float = 0.5
    strata_per_doubling: int = 3
    seed: int = 0


def with_copy_counts(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Add each row's word count (``size``), its source's ``source_size`` and ``target``, and its number of ``copies``.

    The random draw depends only on the seed, ``doc_id`` and ``text``, so it is deterministic under any partitioning.
    Duplicate rows each count towards their source. They tie in the ranking, and tied rows are all selected if more
    than half of them fit in the sample; otherwise none are. A null source is treated like any other, and null ids are
    allowed. Null or blank text has size 0 and no copies. Empty input yields empty output. Other columns pass through
    unless they share a name with an output column.
    """
    size_expr = count_matches(TEXT, WORD)
    draw_expr = uniform(f"{mixture.seed}L", "doc_id", "text")
    with Steps(docs.sparkSession) as steps:
        draws = docs.select("doc_id", "text", "source").selectExpr(
            "source", f"{size_expr} AS size", f"{draw_expr} AS draw"
        )
        sampling_units = steps.store(
            draws.groupBy("source", "size", "draw").agg(
                *aliased_columns(n_rows="count(*)")
            )
        )
        sources = steps.store(
            sampling_units.groupBy("source").agg(
                *aliased_columns(source_size="sum(size * n_rows)")
            )
        )
        sources = steps.store(_with_targets(sources, mixture, steps))
        sources = steps.store(
            _with_scale_factors(sources, sampling_units, mixture, steps)
        )
        cutoffs = _compute_rank_cutoffs(sampling_units, sources, mixture, steps)
        sources = stored_copy(skew_safe_join(sources, cutoffs, ["source"]))

    plan_col = unique_column_name(docs, "plan")
    docs_with_size = docs.drop("size").selectExpr(
        "*", f"explode(array({size_expr})) AS size"
    )
    sampling_plans = broadcast_if_small(sources).selectExpr(f"struct(*) AS {plan_col}")
    probability = _inclusion_probability(f"{plan_col}.level", mixture)
    cutoff = f"try_element_at({plan_col}.cuts, {_size_stratum(mixture)})"
    extra_copy = f"CASE WHEN {probability} >= 1 THEN 1 WHEN {_sampling_rank(draw_expr, probability)} <= {cutoff} THEN 1 ELSE 0 END"
    output_columns = {
        "source_size": expr(f"{plan_col}.source_size"),
        "target": expr(f"{plan_col}.target"),
        "copies": expr(f"if(size = 0, 0, {plan_col}.whole + {extra_copy})"),
    }
    return (
        docs_with_size.join(
            sampling_plans, expr(f"source <=> {plan_col}.source"), "left"
        )
        .withColumns(output_columns)
        .drop(plan_col)
    )


def mix(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return each row of ``docs``, unchanged, as many times as ``with_copy_counts`` specifies."""
    wrapped = docs.selectExpr("doc_id", "text", "source", "struct(*) AS original")
    replicated = with_copy_counts(wrapped, mixture).selectExpr(
        "original", "explode(array_repeat(0, copies))"
    )
    return replicated.select("original.*")


def _inclusion_probability(scale_factor: str, mixture: MixtureConfig) -> str:
    """Build SQL for the inclusion probability, before it is capped at 1."""
    return f"({scale_factor} * pow(size, {double(mixture.length_power)}))"


def _size_stratum(mixture: MixtureConfig) -> str:
    # The 0.5 offset keeps sizes off stratum boundaries, where floating-point rounding would decide the stratum.
    return f"int({mixture.strata_per_doubling} * log2(size + 0.5D))"


def _sampling_rank(draw: str, probability: str) -> str:
    """Build SQL for the Pareto rank: random odds divided by inclusion odds, or null if the probability is 0."""
    return f"try_divide({draw} / (1 - {draw}) * (1 - {probability}), {probability})"


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> str:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("A mixture needs weights, none of them negative.")
    if not isinstance(weights, Mapping):
        return f"array({', '.join(map(double, weights))})[int((place - 1) % {len(weights)})]"
    names = ("NULL" if name is None else literal(name) for name in weights)
    return f"CASE {' '.join(f'WHEN source <=> {name} THEN {double(w)}' for name, w in zip(names, values))} ELSE 0 END"


def _solve_water_filling(buckets: DataFrame, group_col: str) -> DataFrame:
    """For each ``group_col`` value, find the ``level`` at which ``least(level * width, capacity)`` sums to ``volume``.

    Rows are sorted by the level at which they saturate. Each row gives a candidate level by assuming that earlier rows
    are at capacity and the rest are uncapped. That overestimates the volume at any level, except for the correct row,
    so the solution is the maximum candidate.
    """
    rows = buckets.where("width > 0").selectExpr(
        group_col, "width", "capacity", "volume", "capacity / width AS brim"
    )
    window_sums = {
        "filled": running_sum("capacity"),
        "closed": running_sum("width"),
        "surface": group_sum("width"),
    }
    rows = (
        build_ordered_groups(rows, [group_col], ["brim", "width"])
        .add(**window_sums)
        .rows()
    )
    return rows.groupBy(group_col).agg(
        *aliased_columns(
            level="max((volume - (filled - capacity)) / (surface - closed + width))"
        )
    )


def _with_targets(
    sources: DataFrame, mixture: MixtureConfig, steps: Steps
) -> DataFrame:
    """Add each source's ``target`` word count and the number of full copies that fit in it (``whole``)."""
    ordered = build_ordered_groups(
        sources.selectExpr("*", "source_size >= 0 AS corpus"), ["corpus"], ["source"]
    )
    numbered = ordered.add(
        place=row_number(), corpus_size=group_sum("source_size")
    ).rows()
    buckets = steps.store(
        numbered.selectExpr(
            "*",
            f"{_source_weight(mixture.weights)} AS width",
            f"{mixture.max_copies} * source_size AS capacity",
            f"{double(mixture.scale)} * corpus_size AS volume",
        )
    )
    # The corpus-wide level is a single row, so it is safe to broadcast.
    buckets_with_level = skew_safe_join(
        buckets, broadcast(_solve_water_filling(buckets, "corpus")), ["corpus"]
    )
    targets = buckets_with_level.selectExpr(
        "source", "source_size", "least(coalesce(level, 0) * width, capacity) AS target"
    )
    return targets.selectExpr("*", "int(target / greatest(source_size, 1)) AS whole")


def _with_scale_factors(
    sources: DataFrame, sampling_units: DataFrame, mixture: MixtureConfig, steps: Steps
) -> DataFrame:
    """Add ``level``, which scales a source's probabilities so the expected word count equals its remaining target."""
    words_by_size = (
        sampling_units.where("size > 0")
        .groupBy("source", "size")
        .agg(*aliased_columns(capacity="sum(size * n_rows)"))
    )
    buckets = skew_safe_join(words_by_size, sources, ["source"]).selectExpr(
        "source",
        "capacity",
        f"{_inclusion_probability('capacity', mixture)} AS width",
        "target - whole * source_size AS volume",
    )
    return skew_safe_join(
        sources, _solve_water_filling(steps.store(buckets), "source"), ["source"]
    )


def _compute_sample_sizes(candidates: DataFrame) -> DataFrame:
    """Compute each stratum's ``sample_size`` and ``n_docs`` from document sizes and inclusion probabilities alone.

    The sample size is the rounded sum of the probabilities. The rounding error, in words, is carried over to the next
    stratum of shorter documents so that it does not accumulate. A source has at most a few dozen strata.
    """
    aggregations = aliased_columns(
        n_docs="sum(n_rows)",
        words="round(sum(chance * size * n_rows), 3)",
        drawn_size="round(sum(chance * size * n_rows) / sum(chance * n_rows), 6)",
    )
    by_source = (
        candidates.groupBy("source", "stratum").agg(*aggregations).groupBy("source")
    )
    strata = by_source.agg(
        *aliased_columns(
            strata="sort_array(collect_list(struct(stratum, n_docs, words, drawn_size)), false)"
        )
    )
    merge_expr = let(
        "named_struct('owed', due - n * s.drawn_size, 'sizes', concat(so_far.sizes, array(n)))",
        due="so_far.owed + s.words",
        n="least(greatest(bigint(round(due / s.drawn_size)), 0), s.n_docs)",
    )
    initial_state = "named_struct('owed', 0D, 'sizes', CAST(array() AS ARRAY<BIGINT>))"
    strata_with_sizes = strata.selectExpr(
        "*",
        f"aggregate(strata, {initial_state}, (so_far, s) -> {merge_expr}).sizes AS sizes",
    )
    explode_expr = "inline(arrays_zip(strata.stratum, strata.n_docs, sizes)) AS (stratum, n_docs, sample_size)"
    return strata_with_sizes.selectExpr("source", explode_expr)


def _compute_rank_cutoffs(
    sampling_units: DataFrame, sources: DataFrame, mixture: MixtureConfig, steps: Steps
) -> DataFrame:
    """Compute ``cuts`` for each source: a map from each stratum with a non-empty sample to its highest selected rank.

    To avoid sorting a whole stratum in one task, ranks are bucketed into bands of about ``sqrt(n_docs)`` documents.
    A running sum of the band counts gives each band's offset, and each band is then sorted independently.
    """
    probabilities = skew_safe_join(sampling_units, sources, ["source"]).selectExpr(
        "*", f"{_inclusion_probability('level', mixture)} AS chance"
    )
    candidates = probabilities.where(
        "size > 0 AND chance > 0 AND chance < 1"
    ).selectExpr(
        "source",
        f"{_size_stratum(mixture)} AS stratum",
        "size",
        "n_rows",
        "chance",
        f"{_sampling_rank('draw', 'chance')} AS rank",
    )
    with_sample_sizes = skew_safe_join(
        candidates,
        steps.store(_compute_sample_sizes(candidates)),
        ["source", "stratum"],
    )
    banded = with_sample_sizes.selectExpr(
        "*", "floor(ln(rank) * sqrt(n_docs) / 8) AS band"
    )

    band_keys = ["source", "stratum", "band"]
    band_counts = banded.groupBy(*band_keys).agg(*aliased_columns(n_rows="sum(n_rows)"))
    band_offsets = band_counts.selectExpr(
        *band_keys,
        "sum(n_rows) OVER (PARTITION BY source, stratum ORDER BY band) - n_rows AS base",
    )
    midpoint_expr = "base + sum(n_rows) OVER (PARTITION BY source, stratum, band ORDER BY rank) - n_rows / 2 AS middle"
    selected = (
        skew_safe_join(banded, band_offsets, band_keys)
        .selectExpr("*", midpoint_expr)
        .where("middle < sample_size")
    )
    cutoffs = selected.groupBy("source", "stratum").agg(
        *aliased_columns(cut="max(rank)")
    )
    return cutoffs.groupBy("source").agg(
        *aliased_columns(cuts="map_from_entries(collect_list(struct(stratum, cut)))")
    )
