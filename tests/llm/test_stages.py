"""Test that stage tables are reused only when their input is unchanged."""

import os
from pathlib import Path

import pytest

from platewise.llm.corpus import Corpus
from platewise.llm.stages import StageTables


def test_rejects_input_rewritten_with_same_name_and_size(spark, corpus, tmp_path):
    data_dir = corpus(documents=[(1, "first")])
    out_dir = f"{tmp_path}/out"
    original_stat = Path(data_dir, "documents.parquet").stat()
    docs = Corpus(spark, data_dir).documents
    StageTables(out_dir, docs).table("copy", lambda _: docs)
    assert (
        StageTables(out_dir, Corpus(spark, data_dir).documents)
        .table("copy", build=None)
        .first()
        .text
        == "first"
    )

    rewritten_path = Path(corpus(documents=[(1, "other")]), "documents.parquet")
    os.utime(rewritten_path, (original_stat.st_atime, original_stat.st_mtime + 1))
    assert rewritten_path.stat().st_size == original_stat.st_size
    with pytest.raises(FileExistsError, match="same input"):
        StageTables(out_dir, Corpus(spark, data_dir).documents)


@pytest.mark.parametrize("rows", [[], [(1, "text")]])
def test_input_fingerprint_is_independent_of_time_zone(
    spark, as_if_huge, corpus, tmp_path, rows
):
    data_dir = corpus(documents=rows)
    for session in spark, as_if_huge:
        StageTables(f"{tmp_path}/out", Corpus(session, data_dir).documents)
    assert len(list((tmp_path / "out").glob("input-*"))) == 1
