"""Quality classifier that uses gradient-boosted trees on document-level text statistics.

Training and scoring both take the output of ``with_measurements``. Persist that table without the text column so
the corpus is read only once across scoring runs and the label join shuffles only a few numeric values per row.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from platewise.functions.columns import aliased_columns
from platewise.llm.boosting import BoostingParams, Forest, fit_forest
from platewise.llm.sampling import bounded_sample
from platewise.scaling.checkpoints import Steps
from platewise.scaling.joins import skew_safe_join

MAX_TRAINING_ROWS = 50_000

_RATIO_FEATURES = [
    ("word_chars", "n_words"),
    ("n_distinct_words", "n_words"),
    ("n_short_words", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_symbols", "n_words"),
    ("n_exclamations", "n_words"),
    ("n_commas", "n_words"),
    ("n_full_stops", "n_words"),
    ("n_capitals", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_non_letters", "word_chars"),
    ("n_words", "n_lines"),
    ("n_dup_lines", "n_lines"),
    ("n_bullet_lines", "n_lines"),
    ("n_ellipsis_lines", "n_lines"),
    ("ln(1 + n_distinct_words)", "ln(1 + n_words)"),
]
FEATURE_EXPRS = [
    "double(n_words)",
    "double(n_lines)",
    *(
        f"{numerator} / greatest({denominator}, 1)"
        for numerator, denominator in _RATIO_FEATURES
    ),
]
_FEATURE_ARRAY = f"array({', '.join(FEATURE_EXPRS)})"


def fit_quality_model(
    measurements_df: DataFrame,
    labels_df: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Train a model to predict ``labels_df.quality`` from at most ``max_rows`` documents, joined on ``doc_id``.

    Labels with a null id or quality are ignored, and multiple labels for the same id are averaged. Documents are
    deduplicated. If there are no labels, the model always predicts 0.5.
    """
    valid_labels_df = labels_df.where("doc_id IS NOT NULL AND quality IS NOT NULL")
    targets_df = valid_labels_df.groupBy("doc_id").agg(
        *aliased_columns(target="avg(quality)")
    )
    features_df = measurements_df.selectExpr(
        "doc_id", f"{_FEATURE_ARRAY} AS statistics"
    )
    with Steps(measurements_df.sparkSession) as steps:
        training_df = steps.store(
            skew_safe_join(features_df, targets_df, ["doc_id"], "inner")
        )
        sample = bounded_sample(training_df, max_rows).toArrow()
    return fit_forest(
        _to_feature_matrix(sample["statistics"].combine_chunks()),
        sample["target"].to_numpy(),
        params,
    )


def with_quality_score(measurements_df: DataFrame, model: Forest) -> DataFrame:
    """Add a ``score`` column with the predicted probability of label 1, based only on text features.

    Every row is scored, including duplicates, and null text is treated as empty. An existing ``score`` column is
    replaced; all other columns are preserved.
    """

    @arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_to_feature_matrix(features)))

    return measurements_df.withColumn("score", score(expr(_FEATURE_ARRAY)))


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURE_EXPRS))
