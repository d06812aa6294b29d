"""Classification of high-carbon dishes by name, for dishes that have no recipe.

This is a naive Bayes model in which each word's weight is its contribution to the log odds of a high
footprint. The weights stay in a DataFrame that is joined to the words, so vocabulary size is unbounded.
Because the words in a name are not independent, their summed evidence is calibrated with Platt scaling.
"""

import numpy as np
from pyspark.sql import DataFrame

from platewise.functions.columns import double, aliased_columns
from platewise.functions.metrics import DEFAULT_LIMITS, Limits
from platewise.functions.slots import count_filled_slots
from platewise.functions.text import normalize_text
from platewise.models.fit import FitResult, steady, deterministic_sum, with_venue_split
from platewise.scaling.checkpoints import checkpoint
from platewise.scaling.joins import skew_safe_join
from platewise.scaling.ordered import build_ordered_groups, running_sum
from platewise.schema import DISH_KEY

# Smoothing pseudo-count: each word starts with this many dishes at the overall base rate.
_PRIOR_DISHES = 2

# Evidence is clipped to this magnitude and binned in steps of 0.25, so calibration collects at most 642 rows.
_MAX_EVIDENCE = 40


def predict_high_co2e_from_name(
    analysis: DataFrame, menus: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> FitResult:
    """Predict ``score``, the probability of a high carbon footprint, for every named dish.

    The report contains the ROC AUC on the held-out dishes.
    """
    dishes = with_venue_split(analysis, menus).selectExpr(
        *DISH_KEY,
        f"if({count_filled_slots()} > 0, venue_split, 'no_recipe') AS split",
        f"if(split <> 'no_recipe', {limits.high()}, NULL) AS high",
        f"{normalize_text('dish_name')} AS name",
    )
    dishes = checkpoint(dishes).where("name IS NOT NULL")
    name_stats = checkpoint(
        dishes.groupBy("name").agg(
            *aliased_columns(
                n_high="count_if(split = 'train' AND high)",
                n_other="count_if(split = 'train' AND NOT high)",
                test_high="count_if(split = 'test' AND high)",
                test_other="count_if(split = 'test' AND NOT high)",
            )
        )
    )
    name_stats = checkpoint(_with_evidence(name_stats))
    slope, intercept = _calibrate(name_stats)
    scored_names = name_stats.selectExpr(
        "*",
        f"1D / (1D + exp(-({double(slope)} * evidence + {double(intercept)}))) AS score",
    )
    predictions = skew_safe_join(
        dishes, scored_names.selectExpr("name", "score"), ["name"]
    ).drop("name")
    return FitResult(predictions, _compute_auc(scored_names))


def _with_evidence(name_stats: DataFrame) -> DataFrame:
    """Add each name's ``evidence`` and its leave-one-out values, which exclude one of its high or other dishes."""
    base_rate = name_stats.selectExpr(
        "(coalesce(sum(n_high), 0) + 1) / (coalesce(sum(n_high + n_other), 0) + 2)"
    ).first()[0]

    def build_evidence_expr(high_count: str, other_count: str) -> str:
        prior_high = double(_PRIOR_DISHES * base_rate)
        prior_other = double(_PRIOR_DISHES * (1 - base_rate))
        return deterministic_sum(
            f"log1p(greatest({high_count}, 0) / {prior_high}) - log1p(greatest({other_count}, 0) / {prior_other})"
        )

    words = name_stats.selectExpr(
        "*", "explode(array_distinct(split(name, ' '))) AS word"
    )
    word_counts = words.groupBy("word").agg(
        *aliased_columns(word_high="sum(n_high)", word_other="sum(n_other)")
    )
    return (
        skew_safe_join(words, word_counts, ["word"])
        .groupBy(*name_stats.columns)
        .agg(
            *aliased_columns(
                evidence=build_evidence_expr("word_high", "word_other"),
                without_high=build_evidence_expr("word_high - 1", "word_other"),
                without_other=build_evidence_expr("word_high", "word_other - 1"),
            )
        )
    )


def _calibrate(name_stats: DataFrame) -> tuple[float, float]:
    """Fit the slope and intercept of a logistic regression on leave-one-out evidence, using damped Newton steps."""
    outcomes = name_stats.selectExpr(
        "stack(2, without_high, 1D, n_high, without_other, 0D, n_other) AS (evidence, high, n)"
    )
    bin_expr = (
        f"rint(greatest(least(evidence, {_MAX_EVIDENCE}D), -{_MAX_EVIDENCE}D) * 4) / 4"
    )
    histogram = (
        outcomes.groupBy(*aliased_columns(step=bin_expr), "high")
        .agg(*aliased_columns(n="sum(n)"))
        .collect()
    )
    evidence, labels, counts = np.array(sorted(histogram), dtype=float).reshape(-1, 3).T

    design_matrix = np.stack([evidence, np.ones_like(evidence)], axis=1)
    weights = np.zeros(2)
    for _ in range(200):
        probs = 0.5 + 0.5 * np.tanh(design_matrix @ weights / 2)
        hessian = design_matrix.T @ (
            design_matrix * (counts * probs * (1 - probs))[:, None]
        ) + np.eye(2)
        weights += 0.5 * np.linalg.solve(
            hessian, design_matrix.T @ (counts * (labels - probs)) - weights
        )
    return steady(weights[0]), steady(weights[1])


def _compute_auc(scored_names: DataFrame) -> DataFrame:
    by_score = scored_names.groupBy("score").agg(
        *aliased_columns(
            n_high="sum(test_high)", n_other="sum(test_other)", split="'test'"
        )
    )
    ranked = (
        build_ordered_groups(by_score, ["split"], ["score"])
        .add(others_so_far=running_sum("n_other"))
        .rows()
    )
    u_statistic = "sum(n_high * (others_so_far - n_other / 2))"
    return ranked.selectExpr(
        "coalesce(sum(n_high + n_other), 0) AS n_test",
        f"try_divide({u_statistic}, double(sum(n_high)) * sum(n_other)) AS area_under_curve",
    )
