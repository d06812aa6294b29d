"""Test source mixing against a pure-Python reference for target allocation and document ranking."""

import math
import random
import re
from collections import Counter
from dataclasses import replace

import pytest

from platewise.llm import queries
from platewise.llm.expressions import uniform
from platewise.llm.mixing import MixtureConfig, mix, with_copy_counts
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    get_executed_plan,
    split_words,
)
from tests.support.compare import assert_same_rows
from tests.support.plain import group_records

SOURCES = ["hot"] * 12 + [
    "Z",
    "Z",
    "a",
    "b",
    "é",
    "é",
    "é",
    "🌶",
    "ｚ",
    "ｚ",
    None,
    None,
    None,
]


def make_rows(n_rows):
    rng = random.Random(1)
    return [
        (n, "w " * int(rng.lognormvariate(4, 1)), None, rng.choice(SOURCES))
        for n in range(n_rows)
    ]


def allocate_with_caps(total, weights, caps):
    """Allocate the total in proportion to the weights, redistributing any excess until no share exceeds its cap."""
    capped = {}
    while remaining := {
        key: weight for key, weight in weights.items() if key not in capped
    }:
        shares = {
            key: (total - sum(capped.values())) * weight / sum(remaining.values())
            for key, weight in remaining.items()
        }
        if all(share <= caps[key] for key, share in shares.items()):
            return capped | shares
        capped |= {key: caps[key] for key, share in shares.items() if share > caps[key]}
    return capped


def test_mix_approximates_source_targets_regardless_of_partitioning(
    spark, as_if_huge, corpus
):
    rows = [*make_rows(800), *make_edge_case_rows(), (999, "", None, "only blanks")]
    actual = queries.source_mix(spark, corpus(documents=rows)).toArrow().to_pylist()
    assert_same_rows(
        [(x["doc_id"], x["size"]) for x in actual],
        [(row[0], len(split_words(row[1]))) for row in rows],
    )

    by_source = {
        source: source_rows
        for (source,), source_rows in group_records(actual, "source").items()
    }
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in by_source.items()
    }
    weights = dict(zip([*sorted(set(sizes) - {None}), None], [5, 2, 1] * 3))
    targets = allocate_with_caps(
        1.5 * sum(sizes.values()),
        weights,
        {source: 2 * size for source, size in sizes.items()},
    )
    assert any(0 < target < 2 * sizes[source] for source, target in targets.items())
    for source, source_rows in by_source.items():
        assert {row["source_size"] for row in source_rows} == {sizes[source]}
        assert [row["target"] for row in source_rows] == pytest.approx(
            [targets[source]] * len(source_rows)
        )
        abs_error = abs(sum(row["taken"] for row in source_rows) - targets[source])
        assert (
            abs_error
            <= 0.005 * targets[source] + max(row["size"] for row in source_rows) / 2
        )
    assert {row["copies"] for row in actual} == {0, 1, 2}

    repartitioned_df = with_copy_counts(
        documents(as_if_huge, rows[::-1]).repartition(5), queries.DEFAULT_MIXTURE
    )
    assert_same_rows(
        repartitioned_df.select("doc_id", "copies").collect(),
        [(row["doc_id"], row["copies"]) for row in actual],
    )
    assert repartitioned_df.first().level == "theirs" and not re.search(
        "Python|Arrow|Pandas", get_executed_plan(repartitioned_df)
    )


def reference_copy_counts(rows, mixture):
    """Return the copy count per document and the sample size per stratum for a single source."""
    base_copies, remainder = divmod(rows[0]["target"], rows[0]["source_size"])
    sizes, draws = (
        {row["doc_id"]: row[column] for row in rows} for column in ("size", "draw")
    )
    target_words = allocate_with_caps(
        remainder,
        {doc: size ** (1 + mixture.length_power) for doc, size in sizes.items()},
        sizes,
    )
    inclusion_probs = {doc: target_words[doc] / sizes[doc] for doc in sizes}
    copies = {doc: int(base_copies) + (inclusion_probs[doc] == 1) for doc in sizes}
    strata = {
        doc: int(mixture.strata_per_doubling * math.log2(sizes[doc] + 0.5))
        for doc in sizes
        if inclusion_probs[doc] % 1
    }

    word_deficit, sample_sizes = 0, Counter()
    for stratum in sorted(set(strata.values()), reverse=True):
        docs = [doc for doc in strata if strata[doc] == stratum]
        expected_doc_size = sum(target_words[doc] for doc in docs) / sum(
            inclusion_probs[doc] for doc in docs
        )
        word_deficit += sum(target_words[doc] for doc in docs)
        sample_sizes[stratum] = min(
            max(round(word_deficit / expected_doc_size), 0), len(docs)
        )
        word_deficit -= sample_sizes[stratum] * expected_doc_size
        docs.sort(
            key=lambda doc: draws[doc]
            / (1 - draws[doc])
            * (1 - inclusion_probs[doc])
            / inclusion_probs[doc]
        )
        copies |= {doc: int(base_copies) + 1 for doc in docs[: sample_sizes[stratum]]}
    return copies, sample_sizes


def test_stratified_sampling_selects_lowest_ranks_with_seed_independent_sample_sizes(
    spark,
):
    docs_df = documents(spark, [row for row in make_rows(2500) if row[1]])
    samples = []
    sample_sizes = []
    for mixture in queries.DEFAULT_MIXTURE, replace(queries.DEFAULT_MIXTURE, seed=3):
        draw_expr = f"{uniform(f'{mixture.seed}L', 'doc_id', 'text')} AS draw"
        columns = [
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "copies",
            draw_expr,
        ]
        rows = (
            with_copy_counts(docs_df, mixture)
            .selectExpr(*columns)
            .toArrow()
            .to_pylist()
        )
        expected = {
            source: reference_copy_counts(source_rows, mixture)
            for source, source_rows in group_records(rows, "source").items()
        }
        samples.append({row["doc_id"]: row["copies"] for row in rows})
        sample_sizes.append({source: sizes for source, (_, sizes) in expected.items()})
        assert samples[-1] == {
            doc: n for copies, _ in expected.values() for doc, n in copies.items()
        }

    assert (
        sample_sizes[0] == sample_sizes[1]
        and sum(sizes.total() for sizes in sample_sizes[0].values()) > 100
    )
    assert samples[0] != samples[1] and sum(samples[0].values()) == sum(
        samples[1].values()
    )


def test_named_weights_upsample_rows_and_exclude_unlisted_sources(spark):
    docs_df = documents(
        spark,
        [(1, "a b", None, "it's"), (2, "c d", None, None), (3, "e f", None, "unnamed")],
    )
    mixed_df = mix(
        docs_df, MixtureConfig({"it's": 3, None: 1}, scale=4 / 3, max_copies=3)
    )
    assert mixed_df.columns == docs_df.columns
    assert sorted((row.doc_id, row.copies) for row in mixed_df.collect()) == [
        (1, "theirs")
    ] * 3 + [(2, "theirs")]


def test_empty_corpus_returns_no_rows(spark, corpus):
    assert queries.source_mix(spark, corpus()).collect() == []
