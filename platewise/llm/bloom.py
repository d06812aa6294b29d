"""A Bloom filter built from DataFrame operations, used to prune rows before a shuffle join with a large table.

All bits for a key fall in one 64-bit word (a ``cell``), so a membership test is one lookup and one comparison. Words
are grouped into pages and stored as a broadcast table. The size is capped at ``MAX_BYTES``: beyond roughly 30 million
keys, the filter stops growing and its false positive rate rises.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from platewise.functions.columns import aliased_columns
from platewise.llm.expressions import unique_column_name
from platewise.scaling.checkpoints import stored_copy
from platewise.scaling.joins import is_broadcastable, skew_safe_join

MAX_BYTES = 64 << 20

_BYTES_PER_KEY, _BITS_SET_PER_KEY = 2, 5
_WORDS_PER_PAGE = 64
_PAGE_BYTES = 8 * _WORDS_PER_PAGE

Materializer = Callable[[DataFrame], DataFrame]


class BloomFilter:
    """Bloom filter over the 64-bit SQL hash expression ``key`` of a materialized table, with about 0.5% false positives."""

    def __init__(
        self, table: DataFrame, key: str, materialize: Materializer = stored_copy
    ):
        self._n_pages = min(
            table.count() * _BYTES_PER_KEY // _PAGE_BYTES + 1, MAX_BYTES // _PAGE_BYTES
        )
        key_masks = table.selectExpr(
            f"{self._page(key)} AS page",
            f"{_word_index(key)} AS cell",
            f"{_bit_mask(key)} AS bits",
        )
        words = key_masks.groupBy("page", "cell").agg(
            *aliased_columns(bits="bit_or(bits)")
        )
        sparse_pages = words.groupBy("page").agg(
            *aliased_columns(used="map_from_entries(collect_list(struct(cell, bits)))")
        )
        dense_words_expr = f"transform(sequence(0, {_WORDS_PER_PAGE - 1}), cell -> coalesce(try_element_at(used, cell), 0))"
        self._pages = materialize(
            sparse_pages.selectExpr("page", f"{dense_words_expr} AS cells")
        )

    def possible(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose hash in column ``key`` may be in the filter."""
        return self._test(df, key, "semi")

    def impossible(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose hash in column ``key`` is definitely not in the filter."""
        return self._test(df, key, "anti")

    def _test(self, df: DataFrame, key: str, how: str) -> DataFrame:
        page_col = unique_column_name(df, "page")
        words_col = unique_column_name(df, "cells")
        might_contain = f"{self._page(key)} = {page_col} AND ({_bit_mask(key)} & ~{words_col}[{_word_index(key)}]) = 0"
        return df.join(
            broadcast(self._pages.toDF(page_col, words_col)), expr(might_contain), how
        )

    def _page(self, key: str) -> str:
        return f"shiftrightunsigned({key}, {6 * (_BITS_SET_PER_KEY + 1)}) % {self._n_pages}"


def bloom_filter_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    how: str,
    materialize: Materializer = stored_copy,
) -> DataFrame:
    """Join wide rows to a materialized table that few of them match. Supports ``left``, ``inner``, ``semi`` and ``anti``.

    A small table is broadcast. For a larger one, only the rows that pass its Bloom filter are shuffled.
    """
    if is_broadcastable(table):
        return skew_safe_join(df, broadcast(table), [key], how)
    hash_col = unique_column_name(df, "hashed")
    bloom = BloomFilter(table, f"xxhash64({key})", materialize)
    # Use explode so the hash is computed once; the optimizer would inline a plain projection into each of its uses.
    df = df.selectExpr("*", f"explode(array(xxhash64({key}))) AS {hash_col}")
    joined = skew_safe_join(bloom.possible(df, hash_col), table, [key], how)
    if how in ("left", "anti"):
        joined = joined.unionByName(
            bloom.impossible(df, hash_col), allowMissingColumns=True
        )
    return joined.drop(hash_col)


def _word_index(key: str) -> str:
    return f"int({key} & {_WORDS_PER_PAGE - 1})"


def _bit_mask(key: str) -> str:
    bit_positions = (
        f"int(shiftright({key}, {6 * n}) & 63)" for n in range(1, _BITS_SET_PER_KEY + 1)
    )
    return f"({' | '.join(f'shiftleft(1L, {position})' for position in bit_positions)})"
