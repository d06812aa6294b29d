"""Test token stores against per-document tokenization and by reading the stored files directly."""

import hashlib
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from platewise.llm import queries, token_store
from platewise.llm.token_store import read_token_store, write_token_store
from platewise.llm.tokenizing import Encoder
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support.compare import assert_same_rows

TEXT_FRAGMENTS = [
    *"aZéßİΣς'.,!|<1 \t\n\x0b\x1c\x85\xa0́ 味🌶",
    "'s",
    "the ",
    "<|endoftext|>",
    "Word, ",
]


@pytest.fixture(scope="module")
def definition(tokenizer_dir):
    return (tokenizer_dir / queries.TOKENIZER_FILE).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def plain_ids(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def by_word(definition):
    return Encoder(definition, by_word=True)


@pytest.fixture(scope="module")
def store(spark, tokenizer_dir, tmp_path_factory):
    session = spark.newSession()
    store_dir = tmp_path_factory.mktemp("token store")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (n * 37 % 400 - 9, generate_text(n, 5 + n % 60)) for n in range(400)
    ] + make_edge_case_rows()
    return (
        rows,
        store_dir,
        queries.stored_token_digests(
            documents(session, rows), str(store_dir)
        ).collect(),
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), max_size=4
    )
)
def test_per_word_encoding_matches_full_text_encoding(by_word, plain_ids, texts):
    assert by_word.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(plain_ids, texts)
    )


def test_word_cache_eviction_preserves_token_ids(by_word, plain_ids, monkeypatch):
    monkeypatch.setattr("platewise.llm.tokenizing._REMEMBERED_WORDS", 20)
    for text in (generate_text(seed, 200) for seed in range(3)):
        assert by_word.encode(pa.array([text])).to_pylist() == [plain_ids(text)]


def test_all_rows_round_trip_in_doc_id_order(store, plain_ids):
    rows, _, digests = store
    encoded_docs = [(row[0], np.array([*plain_ids(row[1]), 1], "<u4")) for row in rows]
    assert_same_rows(
        [(d[0], *d[2:]) for d in digests],
        [
            (doc_id, len(token_ids), zlib.crc32(token_ids))
            for doc_id, token_ids in encoded_docs
        ],
    )

    sorted_digests = sorted(digests, key=lambda digest: digest.start)
    assert [digest.start for digest in sorted_digests] == [
        0,
        *accumulate(digest.n_tokens for digest in sorted_digests[:-1]),
    ]
    assert [digest.doc_id for digest in sorted_digests] == [
        *sorted(row[0] for row in rows if row[0] is not None),
        None,
        None,
    ]


def test_frames_decompress_independently_and_dictionary_reduces_size(store, plain_ids):
    rows, store_dir, _ = store
    [dictionary] = (path.read_bytes() for path in store_dir.glob("*.zdict"))
    index = pq.read_table(store_dir / "index").sort_by("start").to_pylist()
    assert len({entry["file"] for entry in index}) > 1
    assert index == sorted(index, key=lambda entry: (entry["file"], entry["offset"]))

    texts = dict(row[:2] for row in rows)
    n_bytes_without_dict = 0
    for entry in index[:400]:
        frame = (store_dir / entry["file"]).read_bytes()[entry["offset"] :][
            : entry["length"]
        ]
        content = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        ).decompress(frame)
        assert np.frombuffer(content, "<u2").tolist() == [
            *plain_ids(texts[entry["doc_id"]]),
            1,
        ]
        assert entry["dictionary"] == hashlib.sha256(dictionary).hexdigest()
        n_bytes_without_dict += len(zstandard.compress(content))
    assert sum(entry["length"] for entry in index[:400]) < 0.8 * n_bytes_without_dict


def test_dictionary_trains_within_sample_budget_when_all_texts_are_long(
    spark, tokenizer_dir, tmp_path, plain_ids, monkeypatch
):
    original_train = token_store._train
    training_samples = []
    monkeypatch.setattr(
        token_store,
        "_train",
        lambda samples, level: training_samples.extend(samples)
        or original_train(samples, level),
    )
    rows = [(n, generate_text(n, 1_500)) for n in range(40)]
    tokenizer_path = tokenizer_dir / queries.TOKENIZER_FILE
    write_token_store(
        documents(spark, rows),
        str(tmp_path),
        str(tokenizer_path),
        1,
        by_word=True,
        max_sample_bytes=200_000,
    )

    arrays = [np.array([*plain_ids(text), 1], "<u2").tobytes() for _, text in rows]
    assert 100_000 < sum(map(len, training_samples)) <= 200_000 < sum(map(len, arrays))
    assert any(
        arrays[0].find(sample) > len(arrays[0]) / 3 for sample in training_samples
    )
    n_stored_bytes = sum(pq.read_table(tmp_path / "index")["length"].to_pylist())
    assert n_stored_bytes < 0.9 * sum(
        len(zstandard.compress(array)) for array in arrays
    )


def test_reads_individual_documents_by_id(spark, store, plain_ids):
    rows, store_dir, _ = store
    actual = read_token_store(spark, str(store_dir), "doc_id IN (3, 5, 900)").collect()
    expected = {
        row[0]: [*plain_ids(row[1]), 1] for row in rows if row[0] in (3, 5, 900)
    }
    assert {
        row.doc_id: np.frombuffer(row.ids, "<u4").tolist() for row in actual
    } == expected


def test_byte_level_tokenizer_round_trips_32_bit_end_id_and_corrupt_files_raise(
    spark, tokenizer_dir, tmp_path
):
    tokenizer_path = tokenizer_dir / "byte_bpe_50k.json"
    text = "  Two  spaces\n\nmatter 🌶"
    with pytest.raises(ValueError, match="word by word"):
        Encoder(tokenizer_path.read_text(encoding="utf-8"), by_word=True)
    with pytest.warns(UserWarning, match="No dictionary could be trained on 1 samples"):
        write_token_store(
            documents(spark, [(1, text)]),
            str(tmp_path),
            str(tokenizer_path),
            end_id=70_000,
        )
    *token_ids, end_id = np.frombuffer(
        read_token_store(spark, str(tmp_path)).first().ids, "<u4"
    ).tolist()
    assert (Tokenizer.from_file(str(tokenizer_path)).decode(token_ids), end_id) == (
        text,
        70_000,
    )

    with pytest.raises(FileExistsError):
        write_token_store(
            documents(spark, []), str(tmp_path), str(tokenizer_path), end_id=0
        )
    # Corrupt the files deliberately to check that reads fail.
    for pattern, expected_error in ("*.zst", "cut short"), ("*.zdict", "not the one"):
        next(tmp_path.glob(pattern)).write_bytes(b"damaged")
        with pytest.raises(Exception, match=expected_error):
            read_token_store(spark, str(tmp_path)).collect()


def test_empty_corpus_produces_empty_store(spark, corpus, tokenizer_dir):
    assert queries.token_ids(spark, corpus()).collect() == []
