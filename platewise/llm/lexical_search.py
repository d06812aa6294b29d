"""BM25 ranking of all documents for a set of query items, using tiled dense matrix multiplication.

A score is the dot product of an item's term weights and a document's term impacts. Both are integers, so results do
not depend on partitioning. Each task multiplies a few dozen items by a few hundred documents at a time, restricted to
their shared terms, and keeps only its top-k documents per item. Document texts are processed within their partitions;
only term counts and the top-k candidates are shuffled.

Items are broadcast in size-limited batches (panels), each of which requires one scan of the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from platewise.functions.columns import aliased_columns
from platewise.llm.batches import (
    WordBatch,
    to_list_array,
    parent_indices,
    split_words,
    iter_text_chunks,
)
from platewise.llm.expressions import TEXT
from platewise.llm.tiles import TopKAccumulator, SparseRows, exact_matmul
from platewise.scaling.checkpoints import Steps, stored_copy
from platewise.scaling.ordered import build_ordered_groups, running_sum

PANEL_BYTES = 16 << 20

# Task memory overhead per item, excluding its text: a fixed cost plus a cost for each top-k entry.
_ITEM_BYTES = _PLACE_BYTES = 32
# A term is a run of ASCII letters, digits and non-ASCII characters. Other bytes map to spaces, and A-Z is lowercased.
_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
).lower()

_TERM_COUNTS_SCHEMA = (
    "doc_id BIGINT, n_terms BIGINT, terms ARRAY<INT>, counts ARRAY<INT>"
)
_CANDIDATES_SCHEMA = "item BIGINT, doc_id BIGINT, score BIGINT"


@dataclass(frozen=True)
class BM25Params:
    """Parameters for BM25 in integer arithmetic, with k1 in tenths and b in percent.

    Given N non-empty documents with L terms in total, a term with document frequency df has the weight
    floor(1000 ln((2N+2) / (2df+1))). With term frequency tf in a document of n terms, its impact is
    10**9 tf div (1000 tf + k1 m), where m is 100 - b + (b n N div L).
    """

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "Needs a k1 that is not negative and a b from 0 to 100 percent."
            )

    def impacts(
        self,
        term_counts: SparseRows,
        doc_lengths: np.ndarray,
        n_documents: int,
        corpus_terms: int,
    ) -> SparseRows:
        """Compute BM25 term impacts from term counts and document lengths."""
        # Use Python integers: on a large corpus the product overflows 64 bits before the division.
        relative_lengths = (
            doc_lengths.astype(object) * (self.b_percent * n_documents) // corpus_terms
        ).astype(np.int64)
        length_norm = np.repeat(
            self.k1_tenths * (100 - self.b_percent + relative_lengths),
            term_counts.lengths,
        )
        tf = term_counts.values.astype(np.int64)
        return SparseRows(
            term_counts.lengths,
            term_counts.columns,
            10**9 * tf // (1000 * tf + length_norm),
        )


@dataclass(frozen=True)
class TilingConfig:
    """Maximum items, documents and terms per matrix product, and the panel size. These settings do not affect results."""

    items: int = 100
    documents: int = 256
    terms: int = 2048
    panel_bytes: int = PANEL_BYTES


def search(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    ranking: BM25Params = BM25Params(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return ``item_id``, ``rank``, ``doc_id`` and ``score`` for each item's top ``k`` documents, scored on full ``text``.

    Each distinct term of an item counts once. Only positive scores are returned, so an item may have fewer than ``k``
    rows, and one with null or empty text has none. Ties are broken by ascending ``doc_id``, nulls last. Documents
    without terms are excluded from both ranking and corpus statistics; all other rows count, including duplicates.
    Duplicate items are deduplicated, items that share only an id are ranked separately, and a null ``item_id`` is
    preserved. If either input is empty, the result is empty. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("Needs at least one place for each item.")
    texts = docs.select("doc_id", "text").selectExpr(
        "bigint(doc_id) AS doc_id", f"{TEXT} AS text"
    )
    with Steps(docs.sparkSession) as steps:
        indexed_items = steps.store(
            _assign_panels(
                items, _ITEM_BYTES + k * _PLACE_BYTES, tiling.panel_bytes, steps
            )
        )
        panel_ids = [
            row.panel for row in indexed_items.select("panel").distinct().collect()
        ]
        panels = [
            indexed_items.where(f"panel = {panel_id}") for panel_id in panel_ids or [0]
        ]
        top_k = reduce(
            DataFrame.union,
            (
                _search_panel(texts, panel, k, ranking, tiling, steps)
                for panel in panels
            ),
        )
        return stored_copy(
            top_k.join(indexed_items, "item").select(
                "item_id", "rank", "doc_id", "score"
            )
        )


def extract_terms(texts: pa.StringArray) -> WordBatch:
    """Tokenize texts into normalized terms. The texts must not be null."""
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    normalized = pa.py_buffer(
        content[offsets[0] : offsets[-1]].to_pybytes().translate(_NORMALIZATION_TABLE)
    )
    return split_words(
        pa.StringArray.from_buffers(
            len(texts), pa.py_buffer(offsets - offsets[0]), normalized
        )
    )


def _assign_panels(
    items: DataFrame, overhead_bytes: int, panel_bytes: int, steps: Steps
) -> DataFrame:
    """Assign each distinct item an id (``item``) and a ``panel``. A panel exceeds ``panel_bytes`` by at most one item."""
    distinct_items = (
        items.select("item_id", "text")
        .selectExpr("item_id", f"{TEXT} AS text")
        .distinct()
    )
    with_size = distinct_items.selectExpr(
        "*", f"octet_length(text) + {overhead_bytes} AS size"
    )
    with_id = steps.store(
        with_size.selectExpr("*", "0 AS queue", "monotonically_increasing_id() AS item")
    )
    with_cumulative_size = (
        build_ordered_groups(with_id, ["queue"], ["item"])
        .add(reach=running_sum("size"))
        .rows()
    )
    return with_cumulative_size.selectExpr(
        "item", "item_id", "text", f"(reach - size) DIV {panel_bytes} AS panel"
    )


def _search_panel(
    texts: DataFrame,
    panel: DataFrame,
    k: int,
    ranking: BM25Params,
    tiling: TilingConfig,
    steps: Steps,
) -> DataFrame:
    """Count the panel's terms across the corpus, compute their IDF weights and return the top ``k`` documents per item."""
    sc = texts.sparkSession.sparkContext
    item_table = panel.select("item", "text").toArrow()
    words = extract_terms(item_table["text"].combine_chunks().cast(pa.string()))
    vocabulary = sc.broadcast(words.flat.unique())
    item_terms, _ = _term_frequencies(words, vocabulary.value)

    term_counts = texts.mapInArrow(
        lambda batches: _count_terms(batches, vocabulary), _TERM_COUNTS_SCHEMA
    )
    term_counts = steps.store(term_counts.where("n_terms > 0"))
    n_documents, corpus_terms = term_counts.selectExpr(
        "count(*)", "sum(n_terms)"
    ).first()
    weights = _idf_weights(term_counts, n_documents, len(vocabulary.value))
    broadcast_items = sc.broadcast((item_table["item"].to_numpy(), item_terms, weights))

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, terms, idf = broadcast_items.value
        item_matrix = SparseRows.of(terms, idf[terms.flatten().to_numpy()])
        tiles = [
            (item_ids[item_slice], tile, TopKAccumulator(len(tile.lengths), k))
            for item_slice, tile in item_matrix.tiles(tiling.items)
        ]
        for batch in batches:
            tf = SparseRows.of(batch["terms"], batch["counts"].flatten().to_numpy())
            for doc_slice, doc_tile in tf.tiles(tiling.documents):
                impacts = ranking.impacts(
                    doc_tile,
                    batch["n_terms"][doc_slice].to_numpy(),
                    n_documents,
                    corpus_terms,
                )
                for _, tile, accumulator in tiles:
                    accumulator.offer(
                        exact_matmul(tile, impacts, len(idf), tiling.terms),
                        batch["doc_id"][doc_slice],
                    )
        for tile_item_ids, _, accumulator in tiles:
            row_indices, doc_ids, scores = accumulator.entries()
            yield pa.record_batch(
                {"item": tile_item_ids[row_indices], "doc_id": doc_ids, "score": scores}
            )

    rank_expr = "row_number() OVER (PARTITION BY item ORDER BY score DESC, doc_id NULLS LAST) AS rank"
    ranked = (
        term_counts.where("size(terms) > 0")
        .mapInArrow(score_partition, _CANDIDATES_SCHEMA)
        .selectExpr("*", rank_expr)
    )
    top_k = steps.store(ranked.where(f"rank <= {k}"), replacing=term_counts)
    vocabulary.destroy()
    broadcast_items.destroy()
    return top_k


def _count_terms(
    batches: Iterator[pa.RecordBatch], vocabulary: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        remaining_ids = batch["doc_id"]
        for chunk in iter_text_chunks([batch["text"]]):
            words = extract_terms(chunk.cast(pa.string()))
            chunk_ids = remaining_ids[: len(chunk)]
            remaining_ids = remaining_ids[len(chunk) :]
            terms, counts = _term_frequencies(words, vocabulary.value)
            yield pa.record_batch(
                {
                    "doc_id": chunk_ids,
                    "n_terms": words.counts,
                    "terms": terms,
                    "counts": counts,
                }
            )


def _term_frequencies(
    words: WordBatch, vocabulary: pa.Array
) -> tuple[pa.ListArray, pa.ListArray]:
    """Return the vocabulary indices and frequencies of each text's terms, ignoring out-of-vocabulary terms."""
    term_ids = pc.index_in(words.flat, vocabulary).fill_null(-1).to_numpy()
    stride = max(len(vocabulary), 1)
    flat_indices, counts = np.unique(
        (parent_indices(words.counts) * stride + term_ids)[term_ids >= 0],
        return_counts=True,
    )
    text_ids, term_ids = np.divmod(flat_indices, stride)
    lengths = np.bincount(text_ids, minlength=len(words.counts))
    return to_list_array(lengths, term_ids.astype(np.int32)), to_list_array(
        lengths, counts.astype(np.int32)
    )


def _idf_weights(
    term_counts: DataFrame, n_documents: int, vocabulary_size: int
) -> np.ndarray:
    """Compute the IDF weight of each panel term from its corpus-wide document frequency."""
    idf_expr = f"floor(1000 * ln({2 * n_documents + 2}D / (2 * count(*) + 1)))"
    idf_table = (
        term_counts.selectExpr("explode(terms) AS term")
        .groupBy("term")
        .agg(*aliased_columns(weight=idf_expr))
        .toArrow()
    )
    weights = np.zeros(vocabulary_size, np.int64)
    weights[idf_table["term"].to_numpy()] = idf_table["weight"].to_numpy()
    return weights
