"""End-to-end job that generates all user-facing outputs for uploaded spreadsheets."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from platewise.functions.metrics import DEFAULT_LIMITS, Limits
from platewise.jobs.dashboards import export_chart_tables, export_reports
from platewise.jobs.exports import PDF_VOLUME_ROWS, export_pdf_reports, export_uploads
from platewise.jobs.uploads import Source, process_uploads


def report_uploads(
    spark: SparkSession,
    dish_source: Source,
    price_source: Source | None,
    output: str,
    as_of: date | None = None,
    limits: Limits = DEFAULT_LIMITS,
    rows_per_volume: int = PDF_VOLUME_ROWS,
    **options,
) -> DataFrame:
    """Run ``process_uploads`` with ``options``, then build charts, reports and workbooks from the stored analysis.

    Also writes the ``charts`` and ``report_lines`` tables and the ``workbooks`` and ``reports`` files to ``output``.
    Returns a manifest of each upload's outputs, keyed by ``section`` and ``item_no``, with values in ``text``,
    ``x`` and ``y``, or ``path``. For files, ``x`` is the dish count. An invalid upload has a single ``rejected`` row
    with its status.
    """
    uploads = process_uploads(
        spark, dish_source, price_source, output, limits=limits, **options
    )
    dishes = uploads.analysis.withColumnRenamed("upload_id", "menu_id")
    menus = uploads.dish_files.files.where("status = 'ok'").selectExpr(
        "upload_id AS menu_id"
    )

    chart_marks = export_chart_tables(dishes, f"{output}/charts")
    report_lines = export_reports(
        dishes, f"{output}/report_lines", as_of, limits, menus
    )
    workbooks = export_uploads(uploads, f"{output}/workbooks")
    pdf_reports = export_pdf_reports(
        dishes, f"{output}/reports", as_of, limits, rows_per_volume, menus
    )
    sections = [
        _to_report_items(
            uploads.preview,
            "upload_id",
            "'preview'",
            "row_no",
            text="dish_name",
            x="selling_price",
        ),
        _to_report_items(
            chart_marks, "menu_id", "chart", "mark_no", text="dish_name", x="x", y="y"
        ),
        _to_report_items(report_lines, "menu_id", "'report'", "line_no", text="text"),
        _to_report_items(
            workbooks, "upload_id", "'workbook'", "1L", x="n_rows", path="path"
        ),
        _to_report_items(
            pdf_reports, "menu_id", "'pdf'", "volume", x="n_rows", path="path"
        ),
        _to_report_items(
            uploads.dish_files.rejected, "upload_id", "'rejected'", "0L", text="status"
        ),
    ]
    return reduce(lambda acc, df: acc.union(df), sections)


def _to_report_items(
    df: DataFrame, upload_id: str, section: str, item_no: str, **value_exprs: str
) -> DataFrame:
    column_types = {"text": "STRING", "x": "DOUBLE", "y": "DOUBLE", "path": "STRING"}
    cast_exprs = (
        f"CAST({value_exprs.get(name, 'NULL')} AS {data_type}) AS {name}"
        for name, data_type in column_types.items()
    )
    return df.selectExpr(
        f"{upload_id} AS upload_id",
        f"{section} AS section",
        f"{item_no} AS item_no",
        *cast_exprs,
    )
