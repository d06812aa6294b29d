"""Tests for the corpus package CLI."""

from platewise.llm.__main__ import main


def test_secret_scan_rerun_overwrites_result_without_appending_to_ledger(
    spark, corpus, tmp_path
):
    # Dummy password used only for this test.
    argv = [
        "secret_scan",
        corpus(documents=[(1, "password: made-up-1")]),
        f"{tmp_path}/out",
    ]
    for _ in range(2):
        main(argv, spark)

    assert [
        row.spans for row in spark.read.parquet(f"{tmp_path}/out/result").collect()
    ] == ["assign:0:19"]
    assert spark.read.parquet(f"{tmp_path}/out/files").count() == 1
