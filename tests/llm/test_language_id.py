"""Test the CRF against brute-force enumeration of label sequences, and the model on held-out and code-switched text."""

import tracemalloc
import zlib
from collections import Counter
from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from platewise.llm import language_id, queries
from platewise.llm.batches import splitmix64
from platewise.llm.crf import forward_backward, iter_segment_marginals
from platewise.llm.language_id import fit_language_model, with_language
from tests.llm.support import (
    LANGUAGES,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, generate_text(doc_id, 80, language), language)
        for doc_id, language in enumerate(list(LANGUAGES) * 30)
    ]
    return fit_language_model(documents(spark, rows + make_edge_case_rows()))


def reference_word_scores(model, text):
    """Return the summed feature weights for each word that contains a letter."""
    entries = dict(zip(model.lexicon.to_pylist(), model.entries.tolist()))

    def hash_ngram(ngram, n):
        value = np.zeros(1, np.uint64)
        for letter in ngram.ljust(n, "\0"):
            value = splitmix64(value + ord(letter))
        return int(value[0])

    def extract_features(word):
        yield entries.get(word, 0)
        yield from (
            hash_ngram(word[start : start + n], n)
            for start in range(len(word))
            for n in (1, 2, 3)
        )
        yield from (
            hash_ngram(affix, n) + kind
            for n in (1, 2, 3, 4)
            for kind, affix in ((1, word[:n]), (2, word[-n:]))
        )

    tokens = filter(
        None, ("".join(filter(str.isalpha, word)).lower() for word in split_words(text))
    )
    feature_indices = (
        [feature % model.weights.shape[1] for feature in extract_features(token)]
        for token in tokens
    )
    return np.array(
        [
            model.weights[:, indices].sum(axis=1, dtype=float)
            for indices in feature_indices
        ]
    )


def reference_forward_backward(scores, transitions):
    """Compute the marginals and log partition function of a single sequence, one position at a time."""
    forward = [scores[0]]
    backward = [np.zeros(len(transitions))]
    for forward_scores, backward_scores in zip(scores[1:], scores[:0:-1]):
        forward.append(
            np.logaddexp.reduce(forward[-1][:, None] + transitions, axis=0)
            + forward_scores
        )
        backward.append(
            np.logaddexp.reduce(transitions + backward_scores + backward[-1], axis=1)
        )
    log_partition = np.logaddexp.reduce(forward[-1])
    return np.exp(np.array(forward) + backward[::-1] - log_partition), log_partition


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 5, 1, 5, 3])
    scores = 3 * rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for positions in np.split(np.arange(len(scores)), np.cumsum(lengths)[:-1]):
        paths = [list(path) for path in product(range(3), repeat=len(positions))]
        weights = np.exp(
            [
                scores[positions, path].sum()
                + sum(transitions[t] for t in pairwise(path))
                for path in paths
            ]
        )
        for path, weight in zip(paths, weights / weights.sum()):
            marginals[positions, path] += weight
            for transition in pairwise(path):
                transition_counts[transition] += weight

    posterior = forward_backward(np.exp(scores), transitions, lengths)
    assert posterior.marginals == pytest.approx(marginals)
    assert posterior.steps == pytest.approx(transition_counts)


@pytest.mark.parametrize("stickiness", [4, 40])
@pytest.mark.parametrize(
    "block, segment", [(1, 500), (2, 7), (7, 50), (500, 1), (500, 20)]
)
def test_marginals_are_independent_of_block_and_segment_size(
    block, segment, stickiness
):
    rng = np.random.default_rng(1)
    lengths = np.array([7, 0, 100, 1, 14, 15])
    potentials = np.exp(rng.normal(size=(lengths.sum(), 3)))
    transitions = rng.normal(size=(3, 3)) + stickiness * np.eye(3)
    expected = [
        reference_forward_backward(np.log(seq), transitions)[0]
        for seq in np.split(potentials, np.cumsum(lengths))
        if len(seq)
    ]
    actual = iter_segment_marginals(
        potentials.__getitem__, transitions, lengths, segment, block
    )
    assert np.concatenate([marginals for _, marginals in actual]) == pytest.approx(
        np.concatenate(expected)
    )


def test_predictions_match_reference(spark, model):
    scaled_model = replace(model, weights=model.weights / 20)
    texts = [
        f"{generate_text(n, n * n)} 12, {generate_text(n, 3 * n, 'south').title()} x-{'ñ' * 50}"
        for n in (0, 1, 2, 3, 25)
    ]
    for row in with_language(
        documents(spark, list(enumerate(texts))), scaled_model
    ).collect():
        lang_probs = reference_forward_backward(
            reference_word_scores(scaled_model, row.text), scaled_model.transitions
        )[0].mean(axis=0)
        assert (row.lang_pred, row.score) == (
            scaled_model.languages[lang_probs.argmax()],
            pytest.approx(lang_probs.max(), abs=1e-5),
        )


def test_distributed_gradient_matches_finite_differences(spark, model):
    scaled_model = replace(model, weights=model.weights / 20)
    sequences = [
        ([generate_text(n, 1 + n, lang) for lang in LANGUAGES], list(LANGUAGES))
        for n in range(6)
    ]
    gradient = language_id._summed_gradient(
        scaled_model,
        spark.createDataFrame(sequences, ["passages", "langs"]).repartition(3),
    )

    def iter_log_likelihoods(delta):
        perturbed_model = replace(
            scaled_model,
            weights=scaled_model.weights + delta[:, :-2],
            transitions=scaled_model.transitions + delta[:, -2:],
        )
        for passages, _ in sequences:
            scores = reference_word_scores(perturbed_model, " ".join(passages))
            path = np.repeat([0, 1], len(scores) // 2)
            path_score = (
                scores[np.arange(len(path)), path].sum()
                + perturbed_model.transitions[path[:-1], path[1:]].sum()
            )
            yield path_score - reference_forward_backward(
                scores, perturbed_model.transitions
            )[1]

    for delta in 1e-4 * np.random.default_rng(2).normal(size=(3, *gradient.shape)):
        central_difference = (
            sum(iter_log_likelihoods(delta)) - sum(iter_log_likelihoods(-delta))
        ) / 2
        assert (gradient * delta).sum() == pytest.approx(central_difference, rel=1e-3)


def test_training_uses_each_sampled_word_once_per_epoch(spark, monkeypatch):
    original_summed_gradient = language_id._summed_gradient
    word_counts = Counter()

    def summed_gradient_spy(model, sequences_df):
        word_counts.update(
            word
            for row in sequences_df.collect()
            for passage in row.passages
            for word in split_words(passage)
        )
        return original_summed_gradient(model, sequences_df)

    monkeypatch.setattr(language_id, "_summed_gradient", summed_gradient_spy)
    rows = [
        (1, f"{generate_text(1, 3_000)} {'th' * 99}", "north"),
        (2, "\n" + generate_text(2, 41, "south"), "south"),
    ]
    fit_language_model(documents(spark, rows), n_epochs=1)
    assert word_counts == Counter(word for row in rows for word in split_words(row[1]))


def test_peak_memory_does_not_scale_with_words_times_languages(model, monkeypatch):
    monkeypatch.setattr(language_id, "_CHANCES_AT_ONCE", 100_000)
    weights = np.tile(model.weights, (50, 1))
    transitions = 4 * np.eye(100, dtype=np.float32)
    large_model = replace(
        model,
        languages=list(map(str, range(100))),
        weights=weights,
        transitions=transitions,
    )
    texts = pa.array([generate_text("long", 60_000)])
    tracemalloc.start()
    [prediction] = language_id._identify_languages(large_model, texts)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        prediction["score"].as_py() == pytest.approx(1 / 50, abs=1e-3)
        and peak < 60_000 * 100 * 4 / 2
    )


def test_learned_self_transitions_outweigh_language_switches(model):
    assert model.languages == ["north", "south"]
    assert np.diag(model.transitions).min() > np.diag(model.transitions[::-1]).max()
    assert {"the", "que"} <= set(model.lexicon.to_pylist())


def test_detects_language_switches_in_mixed_text(spark, model):
    text = f"{generate_text('a', 30)} 1234 {generate_text('b', 50, 'south').upper()} {generate_text('c', 10)}"
    [row] = with_language(documents(spark, [(1, text, "north")]), model).collect()

    assert [tuple(run) for run in row.lang_runs] == [
        ("north", 0, 29),
        ("south", 31, 80),
        ("north", 81, 90),
    ]
    assert (row.lang_pred, row.score) == ("south", pytest.approx(5 / 9, abs=0.01))


def test_long_text_is_not_truncated(spark, model):
    text = f"{generate_text('a', 20_000)} {generate_text('b', 21_000, 'south')}"
    assert (
        with_language(documents(spark, [(1, text)]), model).first().lang_pred == "south"
    )


def test_handles_edge_case_rows(spark, model):
    rows = with_language(documents(spark, make_edge_case_rows()), model).collect()
    expected = ["und"] * 4 + ["north"] * 3 + ["und", "south", "south", "north", "north"]
    assert [row.lang_pred for row in rows] == expected
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.9 < row.score <= 1
        for row in rows
    )
    assert {row.words for row in rows} == {"theirs"}


def test_empty_or_unlabelled_corpus_identifies_no_language(spark, corpus):
    assert queries.language_id(spark, corpus()).count() == 0
    unlabelled_df = queries.language_id(spark, corpus(documents=[(None, "some words")]))
    assert [tuple(row) for row in unlabelled_df.collect()] == [
        (None, False, "und", 0.0, 0)
    ]


def test_held_out_labels_do_not_leak_into_training(spark, corpus):
    held_out_by_id = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in range(24)
    }
    rows = [
        (n, generate_text(n, 30, language), language)
        for n, held_out in held_out_by_id.items()
        for language in [list(LANGUAGES)[held_out]]
    ]
    predictions = queries.language_id(spark, corpus(documents=rows)).collect()
    assert {row.doc_id: row.held_out for row in predictions} == held_out_by_id
    assert {row.lang_pred for row in predictions} == {"north"}


def test_held_out_accuracy(spark, data_dirs):
    true_labels = (
        pq.read_table(f"{data_dirs['medium']}/documents.parquet")
        .to_pandas()
        .set_index("doc_id")
        .lang
    )
    predictions = (
        queries.language_id(spark, data_dirs["medium"]).where("held_out").collect()
    )
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in predictions])
        >= 0.98
    )
