"""Ingest uploaded spreadsheets, analyse their dishes and write the result tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from platewise.functions.metrics import DEFAULT_LIMITS, Limits
from platewise.operators.analysis import SUMMARY_COLUMNS, analyze_dishes
from platewise.scaling.joins import skew_safe_join
from platewise.schema import STANDARD_SLOTS
from platewise.sinks.tables import publish_table
from platewise.sources.workbooks import (
    PRICE_LAYOUT,
    LoadedWorkbooks,
    dish_layout,
    load_workbooks,
    read_dish_workbooks,
    read_price_workbooks,
    workbook_files,
)

Source = DataFrame | str

PREVIEW_ROWS = 5


@dataclass(frozen=True)
class AnalyzedUploads:
    """Loaded workbooks and their analysed dishes, with the six result columns and the price file's ``price_status``."""

    dish_files: LoadedWorkbooks
    price_files: LoadedWorkbooks | None
    analysis: DataFrame

    @property
    def preview(self) -> DataFrame:
        """The first rows of each accepted file, with all source columns. Relies on row numbers being contiguous."""
        return self.dish_files.rows.where(f"row_no <= {PREVIEW_ROWS}")


def get_quarantined_files(files: DataFrame, workbooks: LoadedWorkbooks) -> DataFrame:
    """Return the rejected files with their raw content and rejection reasons."""
    return workbooks.rejected.join(
        files.selectExpr("upload_id", "content"), "upload_id"
    )


def validate_workbooks(
    spark: SparkSession, dish_source: Source, price_source: Source, output: str
) -> DataFrame:
    """Validate all dish and price files and return their statuses. Invalid files are written to ``output/rejected``."""
    status_dfs, rejected_dfs = [], []
    for kind, source, layout in ("dish", dish_source, dish_layout()), (
        "price",
        price_source,
        PRICE_LAYOUT,
    ):
        files = workbook_files(spark, source)
        workbooks = load_workbooks(files, layout)
        status_dfs.append(workbooks.files.selectExpr(f"'{kind}' AS kind", "*"))
        rejected_dfs.append(
            get_quarantined_files(files, workbooks).selectExpr(f"'{kind}' AS kind", "*")
        )
    publish_table(rejected_dfs[0].union(rejected_dfs[1]), f"{output}/rejected")
    return status_dfs[0].union(status_dfs[1])


def load_dishes(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Load dish files into ``output/dishes`` and return that table. Invalid files are written to ``output/quarantine``."""
    files = workbook_files(spark, source)
    workbooks = read_dish_workbooks(spark, files)
    publish_table(get_quarantined_files(files, workbooks), f"{output}/quarantine")
    return publish_table(workbooks.rows, f"{output}/dishes")


def load_prices(
    spark: SparkSession, source: Source, output: str
) -> tuple[DataFrame, DataFrame]:
    """Load price files into ``output/prices``, with a row per failed file in ``output/price_errors``; return both."""
    workbooks = read_price_workbooks(spark, source)
    errors = publish_table(
        workbooks.rejected.where("status <> 'skipped'"), f"{output}/price_errors"
    )
    return publish_table(workbooks.rows.drop("extras"), f"{output}/prices"), errors


def analyze_uploads(
    spark: SparkSession,
    dish_source: Source,
    price_source: Source | None = None,
    factors: DataFrame | None = None,
    limits: Limits = DEFAULT_LIMITS,
    slots: int = STANDARD_SLOTS,
    share_prices: bool = False,
) -> AnalyzedUploads:
    """Analyse each valid dish file as one menu, using the same upload's price file if it is also valid.

    With ``share_prices``, all valid price files are merged into a single price list used for every upload.
    """
    dish_files = read_dish_workbooks(spark, dish_source, slots)
    price_files = (
        None if price_source is None else read_price_workbooks(spark, price_source)
    )

    prices = menus = None
    if price_files is not None:
        prices = price_files.rows.withColumnRenamed("upload_id", "price_list_id")
        if not share_prices:
            menus = price_files.files.selectExpr(
                "upload_id AS menu_id", "upload_id AS price_list_id"
            )
    dishes = dish_files.rows.withColumnRenamed("upload_id", "menu_id")
    analysis = analyze_dishes(
        dishes, prices, factors, menus, limits, slots
    ).withColumnRenamed("menu_id", "upload_id")

    if price_files is None:
        analysis = analysis.selectExpr("*", "string(NULL) AS price_status")
    elif share_prices:
        overall_status = price_files.files.selectExpr(
            "if(bool_or(status = 'ok'), 'ok', min(status))"
        )
        analysis = analysis.withColumn("price_status", overall_status.scalar())
    else:
        analysis = skew_safe_join(
            analysis,
            price_files.files.selectExpr("upload_id", "status AS price_status"),
            ["upload_id"],
        )
    return AnalyzedUploads(
        dish_files, price_files, analysis.fillna({"price_status": "none"})
    )


def process_uploads(
    spark: SparkSession,
    dish_source: Source,
    price_source: Source | None,
    output: str,
    **options,
) -> AnalyzedUploads:
    """Run ``analyze_uploads`` with ``options`` and write the results, overwriting any previous run.

    The tables written to ``output`` are ``preview``, ``analysis``, ``summary``, ``quarantine`` (rejected dish files)
    and ``price_errors`` (rejected price files, which the analysis ignores).
    """
    files = workbook_files(spark, dish_source)
    uploads = analyze_uploads(spark, files, price_source, **options)
    empty_errors = uploads.dish_files.rejected.limit(0)
    publish_table(
        get_quarantined_files(files, uploads.dish_files), f"{output}/quarantine"
    )
    publish_table(
        empty_errors if uploads.price_files is None else uploads.price_files.rejected,
        f"{output}/price_errors",
    )
    publish_table(uploads.preview, f"{output}/preview")
    analysis = publish_table(uploads.analysis, f"{output}/analysis")
    publish_table(
        analysis.selectExpr("upload_id", "row_no", *SUMMARY_COLUMNS),
        f"{output}/summary",
    )
    return AnalyzedUploads(uploads.dish_files, uploads.price_files, analysis)
