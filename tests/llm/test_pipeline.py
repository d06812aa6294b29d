"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from platewise.llm.corpus import DOCUMENT_COLUMNS
from platewise.llm.token_store import read_token_store
from tests.llm.support import (
    LANGUAGES,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

BENCHMARK_TEXT = generate_text("item", 30)
CLEAN_DOCS = [
    (n, generate_text(n, 100, language), language, "abc"[n % 3])
    for n, language in enumerate(list(LANGUAGES) * 30)
]
SEEDED_BAD_DOCS = [
    (100, CLEAN_DOCS[0][1], "north", "a"),
    (101, CLEAN_DOCS[1][1] + " más", "south", "a"),
    (102, f"{generate_text('leak', 80)} {BENCHMARK_TEXT}", "north", "a"),
]


def stop(*arguments):
    raise OSError("stopped for the test")


def test_each_stage_drops_only_expected_documents(
    spark, corpus, tmp_path, tokenizer_dir
):
    rows = CLEAN_DOCS + SEEDED_BAD_DOCS + make_edge_case_rows()
    data_dir, docs = corpus(documents=rows, benchmark=[(1, BENCHMARK_TEXT)]), documents(
        spark, rows
    )
    id_counts = [Counter(row[0] for row in rows)]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, with_conflicting_columns(docs), data_dir).write.parquet(
            f"{tmp_path}/{name}"
        )
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        id_counts.append(Counter(row.doc_id for row in docs.select("doc_id").collect()))
        assert name == "token_ids" or docs.columns == DOCUMENT_COLUMNS

    raw, identified, deduplicated, decontaminated, mixed, stored = id_counts
    assert raw - identified == Counter([900, 901, 902, 903, None])
    assert identified - deduplicated == Counter([100, 101, 906])
    assert deduplicated - decontaminated == Counter([102])
    assert (
        mixed == stored
        and mixed <= decontaminated + decontaminated
        and mixed.total() > decontaminated.total()
    )
    assert_same_rows(
        corpus_pipeline.run(spark, data_dir).drop("store").collect(),
        docs.drop("store").collect(),
    )


def test_run_resumes_at_token_stage_after_write_failure(
    spark, corpus, tmp_path, tokenizer_dir, monkeypatch
):
    data_dir = corpus(
        documents=CLEAN_DOCS + SEEDED_BAD_DOCS, benchmark=[(1, BENCHMARK_TEXT)]
    )
    out_dir = f"{tmp_path}/out"
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="at the stage token_ids, run again"
    ):
        patch.setattr("platewise.llm.token_store._with_global_starts", stop)
        corpus_pipeline.run(spark, data_dir, out_dir)

    *completed_stages, last_stage = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, stop) for name, _ in completed_stages), last_stage],
    )
    digests = corpus_pipeline.run(spark, data_dir, out_dir).collect()
    [store_path] = {row.store for row in digests}
    assert store_path == f"{out_dir}/token_ids/attempt-2/files"
    mixed_rows = (
        spark.read.parquet(f"{out_dir}/source_mix/attempt-1/rows")
        .select("doc_id")
        .collect()
    )
    assert_same_rows(
        read_token_store(spark, store_path).select("doc_id").collect(), mixed_rows
    )


def test_fails_fast_on_non_empty_output_dir_or_missing_tokenizer(
    spark, corpus, tokenizer_dir, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("first", stop)])
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, corpus(), out_dir=corpus())
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(FileNotFoundError, match="TOKENIZER_DIR"):
        corpus_pipeline.run(spark, corpus())


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, corpus, tokenizer_dir, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, documents(spark, []), corpus()
        ).collect()
        == []
    )


def test_language_filter_drops_only_texts_without_letters_when_unlabeled(spark):
    docs = documents(spark, [(1, "some words"), (2, "123"), (3, None)])
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_identified_languages(spark, docs, "").collect()
    ] == [1]
