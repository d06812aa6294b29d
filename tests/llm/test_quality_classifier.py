"""Test the gradient-boosted quality classifier against reference implementations and held-out labels."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from platewise.llm import queries
from platewise.llm.boosting import BoostingParams, fit_forest
from platewise.llm.measurements import with_measurements
from platewise.llm.quality_classifier import (
    FEATURE_EXPRS,
    fit_quality_model,
    with_quality_score,
)
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support.awkward import frame


def make_ring_dataset(seed):
    """Generate labeled points that neither a single split nor an additive model can separate."""
    samples = np.random.default_rng(seed).normal(size=(3000, 3))
    return samples, (
        (np.hypot(samples[:, 0], samples[:, 1]) < 1.2) ^ (samples[:, 2] > 0.5)
    ).astype(float)


@pytest.fixture(scope="module")
def forest():
    return fit_forest(*make_ring_dataset(0), BoostingParams())


def test_trees_learn_feature_interaction(forest):
    samples, targets = make_ring_dataset(1)
    assert np.mean((forest.probabilities(samples) > 0.5) == targets) > 0.95


def test_vectorized_prediction_matches_per_tree_traversal(forest):
    def predict_one(sample):
        margin = forest.bias
        for feature, threshold, leaf in zip(
            forest.feature, forest.threshold, forest.leaf
        ):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if sample[feature[node]] > threshold[node] else 1)
            margin += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-margin))

    samples = make_ring_dataset(2)[0][:100]
    assert forest.probabilities(samples) == pytest.approx(
        [predict_one(sample) for sample in samples]
    )


def reference_boosting(samples, targets, params):
    """Return training-set probabilities from boosting with an exhaustive split search instead of histograms."""

    def split_into_leaves(rows, depth):
        def score_node(indices):
            return gradients[indices].sum() ** 2 / (hessians[indices].sum() + params.l2)

        splits = [
            (rows[values <= threshold], rows[values > threshold])
            for values in samples[rows].T
            for threshold in np.unique(values)[:-1]
        ]
        splits = [
            split
            for split in splits
            if min(hessians[child].sum() for child in split) >= params.min_weight
        ]
        best_split = (
            max(splits, key=lambda split: sum(map(score_node, split)), default=[rows])
            if depth
            else [rows]
        )
        has_gain = sum(map(score_node, best_split)) > score_node(rows) + 1e-9
        return (
            [
                leaf
                for child in best_split
                for leaf in split_into_leaves(child, depth - 1)
            ]
            if has_gain
            else [rows]
        )

    margins = np.full(
        len(targets), np.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1))
    )
    for _ in range(params.n_trees):
        probabilities = 1 / (1 + np.exp(-margins))
        gradients, hessians = probabilities - targets, probabilities * (
            1 - probabilities
        )
        for rows in split_into_leaves(np.arange(len(targets)), params.depth):
            margins[rows] -= (
                params.learning_rate
                * gradients[rows].sum()
                / (hessians[rows].sum() + params.l2)
            )
    return 1 / (1 + np.exp(-margins))


def test_quality_scores_match_reference_boosting(spark, corpus):
    rng = np.random.default_rng(3)
    ids = [n for n in range(45) if zlib.crc32(str(n).encode()) % 3 != 1]
    rows = [
        (
            n,
            generate_text(n, 20 + n)
            .replace(" ", "! ", n % 7)
            .replace(".", ",\n", n % 3),
        )
        for n in ids
    ]
    # Use many labels per document to avoid tied targets, so the best split is unique.
    votes = {n: (rng.random(31 + n) < rng.random()).astype(int).tolist() for n in ids}
    data_dir = corpus(
        documents=rows, labels=[(n, vote) for n in ids for vote in votes[n]]
    )

    features = (
        with_measurements(documents(spark, rows)).selectExpr(*FEATURE_EXPRS).collect()
    )
    expected = reference_boosting(
        np.array(features), np.array([np.mean(votes[n]) for n in ids]), BoostingParams()
    )
    actual = {
        row.doc_id: row.score
        for row in queries.quality_scores(spark, data_dir).collect()
    }
    assert actual == pytest.approx(dict(zip(ids, expected)))


def test_handles_edge_case_documents_and_labels(spark):
    texts = [
        generate_text(n, 60) if n % 2 else generate_text(n, 60).replace(" ", "$$$ ")
        for n in range(40)
    ]
    labels = [(n, n % 2) for n in range(40)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (12345, 0),
    ]
    measurements_df = with_measurements(
        documents(spark, [*enumerate(texts), *make_edge_case_rows()])
    )
    model = fit_quality_model(
        measurements_df, frame(spark, "doc_id BIGINT, quality BIGINT", labels)
    )
    rows = with_quality_score(measurements_df, model).collect()

    assert [row.score > 0.5 for row in rows[:40]] == [n % 2 == 1 for n in range(40)]
    assert len(rows) == 40 + len(make_edge_case_rows()) and all(
        0 < row.score < 1 and row.target == "theirs" for row in rows
    )
    assert len({row.score for row in rows if not row.n_words}) == 1


def test_training_excludes_held_out_labels_and_scores_default_to_half(spark, corpus):
    assert queries.quality_scores(spark, corpus()).collect() == []
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in range(12)
    }
    data_dir = corpus(
        documents=[(n, generate_text(n, 30)) for n in is_held_out],
        labels=[(n, 0) for n in is_held_out if is_held_out[n]],
    )
    assert sorted(map(tuple, queries.quality_scores(spark, data_dir).collect())) == [
        (*x, 0.5, 1) for x in is_held_out.items()
    ]


def test_held_out_accuracy_per_class(spark, data_dirs):
    labels = pq.read_table(f"{data_dirs['medium']}/labels.parquet").to_pandas()
    predictions = (
        queries.quality_scores(spark, data_dirs["medium"])
        .where("held_out")
        .toPandas()
        .merge(labels)
    )
    assert (predictions.predicted == predictions.quality).groupby(
        predictions.quality
    ).mean().min() >= 0.85
