"""Helpers for processing a task's Arrow batches in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20


def iter_text_chunks(
    batches: Iterable[pa.Array], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Apply ``chunk_texts`` to each batch and yield the chunks, releasing unused Arrow memory to the OS after each."""
    for texts in batches:
        for chunk in chunk_texts(texts, max_bytes):
            yield chunk
            pa.default_memory_pool().release_unused()


def chunk_texts(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Split texts into ordered chunks that exceed ``max_bytes`` by at most one text. Nulls become empty strings."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    _, starts, counts = np.unique(
        start_offsets(sizes) // max_bytes, return_index=True, return_counts=True
    )
    return (
        texts.slice(start, count).fill_null("") for start, count in zip(starts, counts)
    )


def batch_by_size(
    items: Iterable, size_fn: Callable[..., int], max_size: int
) -> Iterator[list]:
    """Group consecutive items into batches that exceed ``max_size`` by at most one item."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= max_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


@dataclass(frozen=True)
class WordBatch:
    """The flattened words of a batch of texts, with the word count of each text."""

    flat: pa.Array
    counts: np.ndarray


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts on ASCII whitespace. The input must not contain nulls."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    words = word_lists.flatten()
    counts = pc.list_value_length(word_lists).to_numpy().astype(np.int64)
    # Splitting a blank text yields a single empty string, which must not count as a word.
    is_word = pc.binary_length(words).to_numpy() > 0
    return WordBatch(
        words if is_word.all() else words.filter(is_word),
        counts * is_word[start_offsets(counts)],
    )


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, i.e. the exclusive prefix sum of ``lengths``."""
    return np.cumsum(lengths) - lengths


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of contiguous segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def to_list_array(lengths: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build a ``ListArray`` by splitting ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
