"""Command-line interface for analysing spreadsheets or tables and running predefined queries."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from platewise import schema
from platewise.folders import Folder
from platewise.functions.metrics import Limits
from platewise.jobs import exports
from platewise.jobs.dashboards import refresh_dashboards
from platewise.jobs.uploads import process_uploads
from platewise.operators.analysis import analyze_dishes, dish_summary
from platewise.plans.catalog import discover_queries
from platewise.session import build_session
from platewise.sinks.tables import publish_table
from platewise.sources.tables import Tables


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:32}{inspect.getdoc(query)}")
        return
    logging.basicConfig()
    logging.getLogger("platewise").setLevel(logging.INFO)
    options.run(spark or build_session(), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="platewise",
        description="Menu profitability and carbon footprint on Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    uploads_parser = subparsers.add_parser("uploads", help="analyse dish spreadsheets")
    uploads_parser.add_argument("dishes", help="a dish file, or a folder of them")
    uploads_parser.add_argument(
        "--prices",
        help="one price file for all, or a folder with one named after each dish file",
    )
    uploads_parser.add_argument(
        "--factors", help="a CSV or Parquet table of ingredient and co2e_per_kg"
    )
    _add_analysis_options(uploads_parser)
    uploads_parser.set_defaults(run=_run_uploads)

    tables_parser = subparsers.add_parser(
        "tables", help="analyse the menus in a data folder"
    )
    tables_parser.add_argument("data", help="the folder that holds the input tables")
    _add_analysis_options(tables_parser)
    tables_parser.set_defaults(run=_run_tables)

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query and store its rows in OUTPUT/result"
    )
    query_parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    query_parser.add_argument("data", help="the folder that holds the input tables")
    query_parser.add_argument("output")
    _add_volume_option(query_parser)
    query_parser.set_defaults(run=_run_query)

    subparsers.add_parser("list", help="show the ready-made queries")
    return parser


def _add_analysis_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "output",
        help="the folder for the tables analysis and summary, and whatever is asked for",
    )
    parser.add_argument(
        "--min-margin",
        type=float,
        default=Limits.min_margin,
        help="flag margins below this percent",
    )
    parser.add_argument(
        "--max-co2e",
        type=float,
        default=Limits.max_co2e,
        help="flag footprints above this many kg",
    )
    parser.add_argument(
        "--slots",
        type=int,
        default=schema.STANDARD_SLOTS,
        help="ingredients to read per dish",
    )
    parser.add_argument(
        "--workbooks",
        action="store_true",
        help="write a spreadsheet of each menu with its results",
    )
    parser.add_argument(
        "--pdf", action="store_true", help="write a PDF report of each menu"
    )
    parser.add_argument(
        "--dashboards",
        action="store_true",
        help="store the tables behind charts and reports",
    )
    parser.add_argument(
        "--date",
        type=date.fromisoformat,
        help="the date on the reports; today by default",
    )
    _add_volume_option(parser)


def _add_volume_option(parser: argparse.ArgumentParser) -> None:
    help_text = "dishes after which a PDF report continues in a further file"
    parser.add_argument(
        "--rows-per-volume", type=int, default=exports.PDF_VOLUME_ROWS, help=help_text
    )


def _run_uploads(spark: SparkSession, options: argparse.Namespace) -> None:
    uploads = process_uploads(
        spark,
        options.dishes,
        options.prices,
        options.output,
        factors=options.factors and _read_factors(spark, options.factors),
        limits=_limits_from_options(options),
        slots=options.slots,
        share_prices=options.prices is not None
        and Folder(spark, options.prices).is_file(),
    )
    if options.workbooks:
        publish_table(
            exports.export_uploads(uploads, f"{options.output}/workbooks"),
            f"{options.output}/workbook_files",
        )
    _write_reports(uploads.analysis.withColumnRenamed("upload_id", "menu_id"), options)
    for kind, workbooks in ("dish_files", uploads.dish_files), (
        "price_files",
        uploads.price_files,
    ):
        if workbooks is not None:
            workbooks.files.groupBy("status").count().toDF("status", kind).show()


def _run_tables(spark: SparkSession, options: argparse.Namespace) -> None:
    tables = Tables(spark, options.data)
    inputs = (
        tables.dishes,
        tables.optional("prices"),
        tables.optional("carbon_factors"),
        tables.menus,
    )
    analysis = publish_table(
        analyze_dishes(*inputs, _limits_from_options(options), options.slots),
        f"{options.output}/analysis",
    )
    if options.workbooks:
        publish_table(
            exports.export_analysis(analysis, f"{options.output}/workbooks"),
            f"{options.output}/workbook_files",
        )
    _write_reports(analysis, options)
    publish_table(dish_summary(analysis), f"{options.output}/summary").show()


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = discover_queries()[options.name]
    query_kwargs = {
        name: value
        for name, value in vars(options).items()
        if name in inspect.signature(query).parameters
    }
    publish_table(
        query(spark, options.data, **query_kwargs), f"{options.output}/result"
    ).show()


def _write_reports(analysis: DataFrame, options: argparse.Namespace) -> None:
    if options.pdf:
        reports_dir = f"{options.output}/reports"
        files = exports.export_pdf_reports(
            analysis,
            reports_dir,
            options.date,
            _limits_from_options(options),
            options.rows_per_volume,
        )
        publish_table(files, f"{options.output}/report_files")
    if options.dashboards:
        refresh_dashboards(
            analysis,
            f"{options.output}/dashboards",
            options.date,
            _limits_from_options(options),
        )


def _limits_from_options(options: argparse.Namespace) -> Limits:
    return Limits(options.min_margin, options.max_co2e)


def _read_factors(spark: SparkSession, path: str) -> DataFrame:
    reader = spark.read.schema(schema.CARBON_FACTORS_SCHEMA)
    if path.lower().endswith(".csv"):
        return reader.csv(path, header=True, enforceSchema=False, mode="FAILFAST")
    return reader.parquet(path)
