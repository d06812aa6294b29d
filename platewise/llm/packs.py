"""Read and write pack files: concatenated byte strings addressed by offset and length."""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import SparkSession

from platewise.folders import Folder
from platewise.storage import resolve_uri, whole_file

_READ_BYTES = 4 << 20


def create_output_dir(spark: SparkSession, folder: str) -> str:
    """Create a directory for task output and return its URI. Nothing is overwritten, so it must be new or empty."""
    output_dir = Folder(spark, folder)
    if output_dir.names():
        raise FileExistsError(f"{folder} is not empty.")
    output_dir.create()
    return output_dir.uri().rstrip("/")


def write_pack(folder_uri: str, name: str, parts: Sequence[bytes]) -> str:
    """Write a pack file and return its file name, which is ``name`` with ``{}`` replaced by a content hash.

    A retried task either rewrites an identical file or writes one with a different name, so offsets never go stale.
    """
    digest = hashlib.sha256()
    for part in parts:
        digest.update(part)
    name = name.format(digest.hexdigest()[:16])
    with whole_file(folder_uri, name) as stream:
        for part in parts:
            stream.write(part)
    return name


def read_byte_ranges(folder_uri: str, ranges: pa.RecordBatch) -> Iterator[bytes]:
    """Yield the bytes at each row's ``file``, ``offset`` and ``length``, coalescing reads of contiguous ranges."""
    filesystem, root = resolve_uri(folder_uri)
    rows = zip(*(ranges[name].to_pylist() for name in ("file", "offset", "length")))
    for file, file_rows in groupby(rows, itemgetter(0)):
        with filesystem.open_input_file(f"{root}/{file}") as stream:
            for offset, lengths in _coalesce_ranges(row[1:] for row in file_rows):
                reader = pa.BufferReader(stream.read_at(sum(lengths), offset))
                if reader.size() < sum(lengths):
                    raise OSError(f"{file} is cut short.")
                yield from map(reader.read, lengths)


def _coalesce_ranges(
    ranges: Iterable[tuple[int, int]],
) -> Iterator[tuple[int, list[int]]]:
    start, end, lengths = 0, 0, []
    for offset, length in ranges:
        if offset != end or end - start >= _READ_BYTES:
            if lengths:
                yield start, lengths
            start, lengths = offset, []
        lengths.append(length)
        end = offset + length
    yield start, lengths
