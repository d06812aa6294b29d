"""Word shingle sets, represented as 64-bit hashes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from platewise.llm.batches import (
    to_list_array,
    parent_indices,
    splitmix64,
    split_words,
    start_offsets,
    iter_text_chunks,
)
from platewise.llm.expressions import TEXT


def shingle_set(shingle_size: int, share: float = 1.0) -> Column:
    """Return a struct column with the ``size``, 128-bit ``fingerprint`` and ``shingles`` of each ``text``'s shingle set.

    Text is split on ASCII whitespace, and A-Z is lowercased. Text with fewer than ``shingle_size`` words yields one
    shingle, and text with no words yields none. ``shingles`` includes only hashes in the lowest ``share`` fraction
    of the hash space.
    """

    @arrow_udf("size BIGINT, fingerprint BINARY, shingles ARRAY<BIGINT>")
    def compute_shingle_sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            shingles, sizes = _sets(texts, shingle_size)
            fingerprints = [
                xxhash.xxh3_128_digest(doc_shingles)
                for doc_shingles in np.split(shingles, start_offsets(sizes)[1:])
            ]
            is_sampled = (shingles >> np.uint64(32)) < round(share * 2**32)
            n_sampled = np.bincount(
                parent_indices(sizes)[is_sampled], minlength=len(sizes)
            )
            columns = [
                sizes,
                pa.array(fingerprints),
                to_list_array(n_sampled, shingles[is_sampled].view(np.int64)),
            ]
            yield pa.StructArray.from_arrays(
                columns, ["size", "fingerprint", "shingles"]
            )

    return compute_shingle_sets(expr(TEXT))


def parity_bitmap(shingles: Column | str, n_words: Column | str) -> Column:
    """Return a bitmap of ``n_words`` 64-bit words, where each shingle toggles the bit indexed by its low hash bits.

    ``n_words`` must be a power of two.
    """

    @arrow_udf("ARRAY<BIGINT>")
    def build_bitmaps(shingle_sets: pa.Array, widths: pa.Array) -> pa.Array:
        widths = widths.to_numpy().astype(np.int64)
        row_indices = parent_indices(pc.list_value_length(shingle_sets).to_numpy())
        hashes = shingle_sets.flatten().to_numpy()
        bitmaps = np.zeros(widths.sum(), np.int64)
        np.bitwise_xor.at(
            bitmaps,
            start_offsets(widths)[row_indices]
            + ((hashes >> 6) & (widths - 1)[row_indices]),
            1 << (hashes & 63),
        )
        return to_list_array(widths, bitmaps)

    return build_bitmaps(shingles, n_words)


def _sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct shingle hashes, and the shingle count per text."""
    words = split_words(pc.ascii_lower(texts))
    encoded_words = words.flat.cast(pa.binary()).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded_words.dictionary.to_numpy(False)),
        np.uint64,
    )
    word_hashes = vocab_hashes[encoded_words.indices.to_numpy()]

    row_indices = parent_indices(words.counts)
    n_remaining = np.cumsum(words.counts)[row_indices] - np.arange(len(row_indices))
    shingles = word_hashes
    for offset in range(1, shingle_size):
        shingles = np.where(
            n_remaining > offset,
            splitmix64(shingles) + np.roll(word_hashes, -offset),
            shingles,
        )
    is_complete = n_remaining >= np.minimum(words.counts, shingle_size)[row_indices]
    shingles = shingles[is_complete]
    row_indices = row_indices[is_complete]

    for doc_shingles in np.split(shingles, np.flatnonzero(np.diff(row_indices)) + 1):
        doc_shingles.sort()
    is_first = np.ones(len(row_indices), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (
        row_indices[1:] != row_indices[:-1]
    )
    return shingles[is_first], np.bincount(row_indices[is_first], minlength=len(texts))
