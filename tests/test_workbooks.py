"""Tests for spreadsheet ingestion, checked against a reference parse of the same files."""

import numpy as np

from platewise import schema
from platewise.jobs import uploads
from tests.support import workbooks
from tests.support.awkward import frame
from tests.support.compare import running
from tests.support.plain import group_records

FILES_SCHEMA = "upload_id BIGINT, file_name STRING, content BINARY"
HEADERS = {
    "dish": list(schema.dish_headers(3).values()),
    "price": workbooks.PRICE_HEADERS,
}


def number(cell):
    text, is_number = cell
    try:
        return (
            float(text)
            if is_number or not text.strip("0123456789+-.eE \t\r\n")
            else None
        )
    except ValueError:
        return None


@running("validate_workbooks", "awkward")
def test_validation_reports_status_for_each_error_type(outcome):
    dish_files = sorted(row for row in outcome.rows if row[0] == "dish")
    statuses = (
        ["ok"] * 4 + ["skipped"] * 2 + ["unreadable"] * 4 + ["missing_header"] * 2
    )
    assert [row[3] for row in dish_files] == [
        *statuses,
        "bad_number",
        "missing_header",
        "unreadable",
        "ok",
        "ok",
    ]
    assert [row[4] for row in dish_files[:4]] == [2, 2, 5, 0]
    assert dish_files[12][5:7] == (2, "Qty 1 (g)")


def test_process_uploads_is_idempotent(spark, tmp_path):
    files_df = frame(spark, FILES_SCHEMA, [(1, "a.xlsx", workbooks.PLAIN)])
    for _ in range(2):
        uploads.process_uploads(spark, files_df, None, str(tmp_path))
    assert [
        spark.read.parquet(f"{tmp_path}/{name}").count()
        for name in ("preview", "analysis", "summary")
    ] == [2] * 3
