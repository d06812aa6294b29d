"""Test near-duplicate detection against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from platewise.llm import jaccard_join, queries
from platewise.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_components,
    find_similar_class_pairs,
)
from platewise.scaling.checkpoints import Steps
from tests.llm.support import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support.compare import assert_same_rows
from tests.support.metrics import get_plan_metrics
from tests.support.plain import find_connected_components


def make_numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def passage(passage_id, length):
    return make_numbered_words(1000 * passage_id, 1000 * passage_id + length)


def generate_near_duplicate_texts():
    """Generate successive edits of varied lengths near the similarity threshold, plus texts sharing a long passage."""
    rng, texts = random.Random(7), []
    for size in (6, 12, 40, 41, 90, 400):
        words = generate_text(size, size).split()
        for step in range(16):
            texts.append(" ".join(words))
            for _ in range(rng.randint(0, size // 25 + 1)):
                pos = rng.choice([0, len(words), rng.randrange(len(words))])
                words[pos : pos + rng.randint(0, 1)] = [
                    f"new{size}.{step}"
                ] * rng.randint(0, 1)
    texts += [
        f"{generate_text('shared', 40)} {generate_text(('own', n), n % 16)}"
        for n in range(48)
    ]
    boundary_texts = [
        make_numbered_words(*span)
        for span in [(0, 34), (0, 44), (100, 133), (100, 143)]
    ]
    short_texts = [
        "a b",
        "A\tB\n",
        "a b c",
        "É b",
        "é b",
        "a b c d e",
        "a a a a a",
        "a " * 50,
    ]
    return rng.sample(texts + boundary_texts + short_texts, len(texts) + 12)


def get_shingles(text, width):
    words = split_words(ascii_lower(text))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def find_similar_pairs(shingle_sets, threshold):
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(sorted(shingle_sets), 2)
    )
    pairs = (
        (a, b, shared, shared / (len(shingle_sets[a]) + len(shingle_sets[b]) - shared))
        for a, b, shared in overlaps
        if shared
    )
    return [pair for pair in pairs if pair[3] >= threshold]


def reference_labels(rows):
    shingle_sets = {idx: get_shingles(row[1], 5) for idx, row in enumerate(rows)}

    def get_min_doc_id(indices):
        return min(
            (rows[idx][0] for idx in indices if rows[idx][0] is not None), default=None
        )

    for idx, component in find_connected_components(
        shingle_sets, [pair[:2] for pair in find_similar_pairs(shingle_sets, 0.75)]
    ).items():
        duplicates = [
            other for other in component if shingle_sets[other] == shingle_sets[idx]
        ]
        yield rows[idx][0], len(shingle_sets[idx]), get_min_doc_id(
            component
        ), get_min_doc_id(duplicates)


@pytest.mark.parametrize("session", ["spark", "as_if_huge"])
def test_components_match_reference(request, session):
    rows = [
        *enumerate(generate_near_duplicate_texts(), -3),
        *make_edge_case_rows(),
        (950, generate_text("no id", 41)),
        (951, generate_text("long", 59_000)),
    ]
    actual = near_duplicate_components(
        documents(request.getfixturevalue(session), rows)
    ).collect()
    assert_same_rows(actual, reference_labels(rows))
    assert (
        len({row.component_id for row in actual})
        < len({row.class_id for row in actual}) - 50
    )


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(width=2, threshold=0.3, n_orders=5)],
)
def test_finds_all_similar_class_pairs(spark, similarity):
    rows = list(enumerate(generate_near_duplicate_texts()))
    classes = {
        get_shingles(text, similarity.width): doc_id for doc_id, text in reversed(rows)
    }
    expected = find_similar_pairs(
        {doc_id: shingles for shingles, doc_id in classes.items()}, similarity.threshold
    )
    assert_same_rows(
        find_similar_class_pairs(documents(spark, rows), similarity).collect(), expected
    )


def test_deduplicates_large_cluster_with_linear_comparison_count(spark, monkeypatch):
    original_verified = jaccard_join._SimilarityJoin.verified
    pair_counts = []

    def verified_spy(join, pairs_df):
        pair_counts.append(pairs_df.count())
        return original_verified(join, pairs_df)

    monkeypatch.setattr(jaccard_join._SimilarityJoin, "verified", verified_spy)
    cluster = [
        (
            n,
            f"{make_numbered_words(0, n % 150)} edit{n} {make_numbered_words(n % 150 + 1, 150)}",
        )
        for n in range(1, 601)
    ]
    docs_df = documents(
        spark, [*cluster, (None, cluster[5][1]), cluster[0], *make_edge_case_rows()]
    )
    deduplicated_df = drop_near_duplicates(docs_df)

    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text").collect(),
        {cluster[0], *(row[:2] for row in make_edge_case_rows())},
    )
    assert sum(pair_counts) < 5 * len(cluster)


def test_retained_texts_are_not_shuffled_when_broadcast_is_disabled(as_if_huge):
    rows = [(n, passage(n, 9)) for n in range(2_000)]
    deduplicated_df = drop_near_duplicates(
        documents(as_if_huge, [*rows, rows[0], (None, rows[1][1]), (2_000, rows[2][1])])
    )
    assert_same_rows([row[:2] for row in deduplicated_df.collect()], rows)
    assert (
        0
        < sum(get_plan_metrics(deduplicated_df, "Exchange", "shuffleRecordsWritten"))
        < 50
    )


def test_templated_texts_below_threshold_are_not_paired(spark, monkeypatch):
    original_tiled_join = jaccard_join.tiled_join
    pair_counts = []

    def tiled_join_spy(*args):
        pairs_df = original_tiled_join(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(jaccard_join, "tiled_join", tiled_join_spy)
    # The template is 80% of each text, so its shingles appear in the prefix, but Jaccard similarity is only 2/3.
    rows = [(n, f"{passage(0, 164)} {passage(n, 32 + n % 12)}") for n in range(1, 301)]
    rows.append((301, f"{rows[0][1]} postscript"))
    assert_same_rows(
        near_duplicate_components(documents(spark, rows)).collect(),
        reference_labels(rows),
    )
    assert sum(pair_counts) < len(rows)


def test_form_letter_candidates_are_pruned_before_shuffle(spark, monkeypatch):
    original_within_bounds = jaccard_join._SimilarityJoin._within_bounds
    pair_counts = []
    rng = random.Random(4)

    def within_bounds_spy(join, candidates_df):
        pair_counts.append(candidates_df.count())
        return original_within_bounds(join, candidates_df)

    monkeypatch.setattr(
        jaccard_join._SimilarityJoin, "_within_bounds", within_bounds_spy
    )
    choices = [rng.choices(range(4), k=16) for _ in range(500)]
    choices += [
        [*variants[:n], (variants[n] + 1) % 4, *variants[n + 1 :]]
        for n, variants in enumerate(choices[:16])
    ]
    rows = list(
        enumerate(
            " ".join(passage(4 * n + variant, 15) for n, variant in enumerate(variants))
            for variants in choices
        )
    )
    actual = near_duplicate_components(documents(spark, rows)).collect()

    assert_same_rows(actual, reference_labels(rows))
    assert len({row.component_id for row in actual}) == 500
    assert pair_counts[-1] < 0.01 * len(rows) * (len(rows) - 1) / 2


def test_finds_similar_pairs_across_bitmap_widths(spark):
    rows = [(n_words, make_numbered_words(0, n_words)) for n_words in range(60, 420, 9)]
    expected = find_similar_pairs(
        {doc_id: get_shingles(text, 5) for doc_id, text in rows}, 0.75
    )
    assert_same_rows(
        find_similar_class_pairs(documents(spark, rows)).collect(), expected
    )


def test_additional_orderings_prune_false_positives_from_frequency_ordering(
    spark, monkeypatch
):
    monkeypatch.setattr(
        jaccard_join._SimilarityJoin, "_bitmaps_allow", lambda join: "true"
    )
    # Each text has one common and one rare passage, so texts sharing the rare one are candidates but below the threshold.
    texts = [f"{passage(n % 2, 60)} {passage(10 + n // 2, 8)}" for n in range(12)]
    with Steps(spark) as steps:
        join = jaccard_join._SimilarityJoin(
            documents(spark, list(enumerate(texts))),
            SimilarityConfig(n_orders=6),
            steps,
        )
        candidates_df = steps.store(
            join.pairs_across(join.nodes.selectExpr("node", "node AS part"))
        )
        assert (candidates_df.count(), join.filtered(candidates_df).count()) == (
            2 * 15 + 6,
            2 * 15,
        )


def test_empty_corpus_returns_no_rows(spark, corpus):
    assert queries.near_duplicates(spark, corpus()).collect() == []
