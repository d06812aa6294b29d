"""Queries for ingesting spreadsheets and exporting spreadsheets and PDF reports."""

from pyspark.sql import DataFrame, SparkSession

from platewise.jobs import deliveries, uploads
from platewise.plans.dashboards.queries import YEAR_END_REPORT_DATE
from platewise.plans.inputs import load_analysis
from platewise.scaling.checkpoints import new_checkpoint_path
from platewise.schema import RESULT_COLUMNS
from platewise.sinks.tables import publish_table
from platewise.sources.tables import Tables


def validate_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each uploaded workbook and report the reason for any failure."""
    tables = Tables(spark, data_dir)
    output = output or new_checkpoint_path(spark, "validation")
    return uploads.validate_workbooks(
        spark, tables.dish_workbooks, tables.price_workbooks, output
    )


def read_dish_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all valid dish workbooks into a single typed table."""
    dishes = uploads.load_dishes(
        spark,
        Tables(spark, data_dir).dish_workbooks,
        output or new_checkpoint_path(spark, "dish-files"),
    )
    return dishes.selectExpr(
        "* EXCEPT (extras)", "bigint(size(extras)) AS n_extra_cells"
    )


def read_price_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all valid price workbooks, adding an error row with ``row_no`` 0 for each failed file."""
    output = output or new_checkpoint_path(spark, "price-files")
    prices, errors = uploads.load_prices(
        spark, Tables(spark, data_dir).price_workbooks, output
    )
    return prices.selectExpr(
        "upload_id", "row_no", "'ok' AS status", "ingredient", "price_per_g"
    ).union(errors.selectExpr("upload_id", "0L", "status", "NULL", "NULL"))


def analyze_workbook_uploads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Analyze and flag the dishes in each uploaded workbook, using its price workbook if present."""
    tables = Tables(spark, data_dir)
    output = output or new_checkpoint_path(spark, "uploads")
    price_files = tables.optional("price_workbooks")
    factors = tables.optional("carbon_factors")
    result = uploads.process_uploads(
        spark, tables.dish_workbooks, price_files, output, factors=factors
    )
    return result.analysis.selectExpr(
        "upload_id",
        "row_no",
        "dish_name",
        "selling_price",
        *RESULT_COLUMNS,
        "price_status"
    )
