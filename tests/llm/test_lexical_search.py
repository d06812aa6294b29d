"""Test BM25 search against a brute-force reference that scores every item-document pair using Python integers."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platewise.llm import queries
from platewise.llm.lexical_search import BM25Params, TilingConfig, search, extract_terms
from platewise.llm.tiles import TopKAccumulator, SparseRows, exact_matmul
from tests.llm.support import (
    BENCHMARK_SCHEMA,
    ascii_lower,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.awkward import frame
from tests.support.compare import assert_same_rows

DUPLICATE_DOCS = [
    (500 - number, generate_text("copied", 30)) for number in range(40)
] + [(None, generate_text("copied", 30))]
DOCS = [
    *((n, generate_text(n, 3 + 7 * n, ["north", "south"][n % 2])) for n in range(70)),
    *DUPLICATE_DOCS,
    *make_edge_case_rows(),
]
DOCS += [(80, "ÉL_come;Él"), (-(2**63), "rare"), (None, "rare"), (2**63 - 1, "rare")]
ITEMS = [
    (n, generate_text(n * 5, 12, ["north", "south"][n % 2]).upper()) for n in range(9)
]
ITEMS += [
    *[(20, generate_text("copied", 20))] * 2,
    (21, "él COME come"),
    (21, "rare"),
    (None, "46 🌶"),
    (22, "nowhere"),
]
ITEMS += [
    (23, None),
    (24, ""),
    (25, "?!"),
    (26, generate_text("long", 60_000)),
    (27, generate_text("repeated", 9, "south")),
]


def reference_tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_search(rows, items, k=10, k1=8, b=90):
    docs = [
        (row[0], Counter(reference_tokenize(row[1])))
        for row in rows
        if reference_tokenize(row[1])
    ]
    doc_freq = Counter(term for _, tf in docs for term in tf)
    total_terms = sum(tf.total() for _, tf in docs)
    idf = {
        term: math.floor(
            1000 * math.log((2 * len(docs) + 2) / (2 * doc_freq[term] + 1))
        )
        for term in doc_freq
    }
    for item_id, text in set(items):
        terms, hits = set(reference_tokenize(text)), []
        for doc_id, tf in docs:
            length_norm = 100 - b + b * tf.total() * len(docs) // total_terms
            if score := sum(
                idf[t] * (10**9 * tf[t] // (1000 * tf[t] + k1 * length_norm))
                for t in terms & tf.keys()
            ):
                hits.append((doc_id, score))
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        yield from ((item_id, rank, *hit) for rank, hit in enumerate(hits[:k], 1))


def to_sparse_rows(matrix):
    rows, columns = np.nonzero(matrix)
    return SparseRows(
        np.bincount(rows, minlength=len(matrix)), columns, matrix[rows, columns]
    )


def test_top_ten_matches_reference_with_ties_and_edge_cases(spark, corpus):
    result_df = queries.ranked_search(spark, corpus(documents=DOCS, benchmark=ITEMS))
    assert result_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(result_df.collect(), reference_search(DOCS, ITEMS))


def test_results_are_independent_of_tiling_and_partitioning(as_if_huge):
    docs_df = documents(as_if_huge, DOCS).repartition(3)
    items_df = with_conflicting_columns(frame(as_if_huge, BENCHMARK_SCHEMA, ITEMS))
    result_df = search(
        docs_df,
        items_df,
        4,
        BM25Params(12, 75),
        TilingConfig(items=3, documents=7, terms=50, panel_bytes=2000),
    )
    assert_same_rows(result_df.collect(), reference_search(DOCS, ITEMS, 4, 12, 75))


@pytest.mark.parametrize(
    "rows, items",
    [([], ITEMS[:2]), (DOCS[:2], []), ([(1, None), (2, "...")], [(1, "?")])],
)
def test_returns_no_rows_when_documents_or_items_have_no_terms(
    spark, corpus, rows, items
):
    assert (
        queries.ranked_search(spark, corpus(documents=rows, benchmark=items)).collect()
        == []
    )


@settings(deadline=None)
@given(
    st.lists(
        st.text() | st.text(st.characters(max_codepoint=0xA0)), min_size=1, max_size=5
    )
)
def test_bytewise_tokenization_and_case_folding_match_regex_reference(texts):
    words = extract_terms(pa.array(texts)[1:])
    expected = [reference_tokenize(text) for text in texts[1:]]
    assert (words.flat.to_pylist(), words.counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_matmul_is_exact_beyond_double_precision():
    rng = np.random.default_rng(0)
    left, right = (
        rng.integers(2**25, size=(n, 900)) * (rng.random((n, 900)) < 0.6)
        for n in (4, 5)
    )
    assert ((left.astype(float) @ right.T).astype(np.int64) != left @ right.T).any()
    assert (
        exact_matmul(to_sparse_rows(left), to_sparse_rows(right), 900, max_width=2048)
        == left @ right.T
    ).all()
    with pytest.raises(OverflowError):
        exact_matmul(
            to_sparse_rows(left << 4), to_sparse_rows(right), 900, max_width=2048
        )


def test_length_normalization_does_not_overflow_on_large_corpus():
    impacts = BM25Params().impacts(
        to_sparse_rows(np.array([[3]])),
        np.array([10**8]),
        n_documents=10**11,
        corpus_terms=10**14,
    )
    assert impacts.values.tolist() == [3 * 10**9 // (3000 + 8 * (10 + 9 * 10**6))]


@pytest.mark.parametrize("seed", range(5))
def test_top_k_breaks_ties_by_smallest_id_regardless_of_tile_order(seed):
    scores = np.random.default_rng(seed).integers(3, size=(6, 60))
    ids = random.Random(seed).sample(range(60), 60)
    top_k = TopKAccumulator(6, k=5)
    for start in range(0, 60, 8):
        top_k.offer(scores[:, start : start + 8], pa.array(ids[start : start + 8]))
    expected = [
        sorted(zip(ids, row_scores), key=lambda hit: (-hit[1], hit[0]))[:5]
        for row_scores in scores
    ]
    rows, actual_ids, actual_scores = top_k.entries()
    assert list(zip(rows, actual_ids.to_pylist(), actual_scores)) == [
        (n, *hit) for n, hits in enumerate(expected) for hit in hits
    ]
