"""Compressed storage for token ids, with random access by document.

A store is a directory with three kinds of files:

- ``dictionary-HASH.zdict``: a Zstandard dictionary trained on serialized id arrays. Short documents compress poorly
  on their own; with the dictionary they compress about as well as a single long stream.
- ``shard-NUMBER-PART-HASH.zst``: one frame per document, in ascending ``doc_id`` order within and across files.
  A frame holds the ids as little-endian unsigned integers of ``id_bytes`` each.
- ``index``: a Parquet table with each document's ``file``, ``offset``, ``length``, ``n_tokens``, ``start`` offset
  in the global token stream and the SHA-256 of the required ``dictionary``. It is written last.
"""

import hashlib
import math
import os
import warnings
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, expr, lit

from platewise.folders import Folder
from platewise.functions.columns import aliased_columns
from platewise.llm.batches import batch_by_size, start_offsets, iter_text_chunks
from platewise.llm.expressions import TEXT
from platewise.llm.packs import read_byte_ranges, create_output_dir, write_pack
from platewise.llm.sampling import sample_by_key
from platewise.llm.tokenizing import Encoder
from platewise.scaling.checkpoints import Steps, checkpoint_if_needed
from platewise.scaling.joins import broadcast_if_small
from platewise.scaling.sizes import get_shuffle_partitions
from platewise.storage import read_file

MAX_DICTIONARY_DOCUMENTS = 2_000
MAX_SAMPLE_BYTES = 8 << 20

_DICTIONARY_FILE = "dictionary-{}.zdict"
_DICTIONARY_BYTES = 112 << 10
_SAMPLE_CHUNK_BYTES = 2048
_FILE_BYTES = 64 << 20
_BATCH_BYTES = 8 << 20

_INDEX_SCHEMA = "doc_id BIGINT, shard INT, file STRING, offset BIGINT, length BIGINT, n_tokens BIGINT, start BIGINT"


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    by_word: bool = False,
    max_dictionary_documents: int = MAX_DICTIONARY_DOCUMENTS,
    max_sample_bytes: int = MAX_SAMPLE_BYTES,
    level: int = 3,
) -> None:
    """Tokenize each row's full ``text``, append ``end_id`` and write a store to ``folder``, which must be unused.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file; see ``Encoder`` for ``by_word``. The dictionary is trained
    on at most ``max_sample_bytes`` of ids, sampled from at most ``max_dictionary_documents`` documents of any length.
    If training fails, e.g. on a few short texts, a warning is issued and the frames use an empty dictionary.

    Every row is stored. Null texts are treated as empty, null ids sort last, and rows with duplicate ids are ordered
    by text hash. Empty input produces an empty store. Other columns are ignored.
    """
    spark = docs.sparkSession
    uri = create_output_dir(spark, folder)
    texts_df = checkpoint_if_needed(
        docs.select("doc_id", "text").selectExpr(
            "bigint(doc_id) AS doc_id", f"{TEXT} AS text"
        )
    )

    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    id_dtype = np.dtype(
        "<u2"
        if max(Encoder(definition, by_word).n_ids - 1, end_id) < 1 << 16
        else "<u4"
    )
    tokenizer_broadcast = spark.sparkContext.broadcast({"definition": definition})

    def serialize(texts: pa.Array) -> Iterator[bytes]:
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        if "encoder" not in tokenizer_broadcast.value:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer_broadcast.value["encoder"] = Encoder(
                tokenizer_broadcast.value["definition"], by_word
            )
        return _serialize_token_ids(
            tokenizer_broadcast.value["encoder"], texts, end_id, id_dtype
        )

    dictionary = _train(
        _sample_dictionary_chunks(
            texts_df, serialize, max_dictionary_documents, max_sample_bytes
        ),
        level,
    )
    write_pack(uri, _DICTIONARY_FILE, [dictionary])

    def compress_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, int, bytes]]:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            level, zstd_dict, write_checksum=True, write_dict_id=False
        )
        for batch in batches:
            for doc_id, token_bytes in zip(
                batch["doc_id"].to_pylist(), serialize(batch["text"])
            ):
                yield doc_id, len(
                    token_bytes
                ) // id_dtype.itemsize, compressor.compress(token_bytes)

    # The two extra keys spread a skewed id across shards; rows with the same id and text hash are identical.
    keyed_df = texts_df.selectExpr(
        "*", "xxhash64(text) AS tie", "spark_partition_id() AS origin"
    )
    sort_keys = [asc_nulls_last("doc_id"), "tie"]
    sharded_df = (
        keyed_df.repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    with Steps(spark) as steps:
        locations_df = steps.store(
            sharded_df.mapInArrow(
                lambda batches: _write_shard(uri, compress_documents(batches)),
                _INDEX_SCHEMA,
            )
        )
        index_df = _with_global_starts(locations_df, steps).withColumns(
            {
                "dictionary": lit(hashlib.sha256(dictionary).hexdigest()),
                "id_bytes": lit(id_dtype.itemsize),
            }
        )
        index_df.sortWithinPartitions("start").write.parquet(f"{folder}/index")


def read_token_store(
    spark: SparkSession, folder: str, where: Column | str = "true"
) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers).

    ``where`` filters the index, e.g. ``doc_id = 7``, and only the matching frames are fetched. The read fails if a
    frame is corrupt or the dictionary's hash does not match the index.
    """
    uri = Folder(spark, folder).uri().rstrip("/")

    def read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decompress = _load_decompressor(
                uri, batch["dictionary"][0].as_py()
            ).decompress
            id_dtype = f"<u{batch['id_bytes'][0].as_py()}"
            id_arrays = (
                np.frombuffer(decompress(frame), id_dtype).astype("<u4")
                for frame in read_byte_ranges(uri, batch)
            )
            keys = batch.select(["doc_id", "start"])
            for chunk in batch_by_size(id_arrays, lambda ids: ids.nbytes, _BATCH_BYTES):
                output = keys[: len(chunk)]
                keys = keys[len(chunk) :]
                output = output.append_column(
                    "n_tokens", pa.array(map(len, chunk), pa.int64())
                )
                yield output.append_column(
                    "ids", pa.array([ids.tobytes() for ids in chunk])
                )

    # The index is far smaller than the data it points to, so partition explicitly by shard id to spread the reads.
    index_df = (
        spark.read.parquet(f"{folder}/index")
        .where(where)
        .repartitionById(get_shuffle_partitions(spark), "shard")
    )
    return index_df.sortWithinPartitions("start").mapInArrow(
        read_documents, "doc_id LONG, start LONG, n_tokens LONG, ids BINARY"
    )


def _serialize_token_ids(
    encoder: Encoder, texts: pa.Array, end_id: int, id_dtype: np.dtype
) -> Iterator[bytes]:
    end_bytes = np.array(end_id, id_dtype).tobytes()
    for chunk in iter_text_chunks([texts], _BATCH_BYTES):
        encoded = encoder.encode(chunk)
        ids, offsets = (
            encoded.values.to_numpy().astype(id_dtype),
            encoded.offsets.to_pylist(),
        )
        yield from (
            ids[start:stop].tobytes() + end_bytes
            for start, stop in zip(offsets, offsets[1:])
        )


def _sample_dictionary_chunks(
    docs: DataFrame,
    serialize: Callable[[pa.Array], Iterator[bytes]],
    max_documents: int,
    max_bytes: int,
) -> list[bytes]:
    """Sample chunks of serialized ids for training. Each sampled document has an equal quota, spaced evenly over it."""
    max_chunks = max(max_bytes // _SAMPLE_CHUNK_BYTES, 1)
    with Steps(docs.sparkSession) as steps:
        sample_df = sample_by_key(docs, min(max_documents, max_chunks), steps)
        chunks_per_doc = max_chunks // max(sample_df.count(), 1)

        def extract_chunks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                chunks = []
                for token_bytes in serialize(batch["text"]):
                    stride = _SAMPLE_CHUNK_BYTES * math.ceil(
                        len(token_bytes) / (_SAMPLE_CHUNK_BYTES * chunks_per_doc)
                    )
                    chunks += [
                        token_bytes[start : start + _SAMPLE_CHUNK_BYTES]
                        for start in range(0, len(token_bytes), stride)
                    ]
                yield pa.record_batch({"piece": pa.array(chunks, pa.binary())})

        sampled_chunks = (
            sample_df.select("text")
            .mapInArrow(extract_chunks, "piece BINARY")
            .toArrow()["piece"]
            .to_pylist()
        )
    # Dictionary training is order-sensitive, so sort by hash to make the result independent of task order.
    return sorted(sampled_chunks, key=lambda chunk: hashlib.sha256(chunk).digest())


def _train(pieces: list[bytes], level: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, pieces, k=200, d=6, level=level
        ).as_bytes()
    except zstandard.ZstdError as error:
        if pieces:
            warnings.warn(
                f"No dictionary could be trained on {len(pieces)} samples: {error}",
                stacklevel=3,
            )
        return b""


def _write_shard(
    uri: str, frames: Iterator[tuple[int | None, int, bytes]]
) -> Iterator[pa.RecordBatch]:
    """Write a partition's frames and yield their index rows, with ``start`` relative to the shard."""
    shard, start = TaskContext.get().partitionId(), 0
    for part, documents in enumerate(
        batch_by_size(frames, lambda document: len(document[2]) + 200, _FILE_BYTES)
    ):
        doc_ids, n_tokens, contents = zip(*documents)
        file = write_pack(uri, f"shard-{shard:07d}-{part:04d}-{{}}.zst", contents)
        lengths = np.array([len(content) for content in contents])
        n_tokens = np.array(n_tokens)
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "shard": np.full(len(contents), shard, np.int32),
                "file": pa.repeat(file, len(contents)),
                "offset": start_offsets(lengths),
                "length": lengths,
                "n_tokens": n_tokens,
                "start": start + start_offsets(n_tokens),
            }
        )
        start += n_tokens.sum()


def _with_global_starts(locations_df: DataFrame, steps: Steps) -> DataFrame:
    # The unpartitioned window is safe because it only sees one row per shard.
    shard_totals = locations_df.groupBy("shard").agg(
        *aliased_columns(total="sum(n_tokens)")
    )
    shard_offsets = steps.store(
        shard_totals.selectExpr(
            "shard", "sum(total) OVER (ORDER BY shard) - total AS base"
        )
    )
    return (
        locations_df.join(broadcast_if_small(shard_offsets), "shard")
        .withColumn("start", expr("base + start"))
        .drop("base")
    )


def _load_decompressor(uri: str, digest: str) -> zstandard.ZstdDecompressor:
    dictionary = read_file(f"{uri}/{_DICTIONARY_FILE.format(digest[:16])}")
    if hashlib.sha256(dictionary).hexdigest() != digest:
        raise ValueError(
            "The dictionary is not the one that the store was written with."
        )
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
