"""Build the dashboard tables for all menus from a single analysis DataFrame."""

from datetime import date

from pyspark.sql import DataFrame

from platewise.functions.columns import aliased_columns
from platewise.functions.metrics import DEFAULT_LIMITS, Limits
from platewise.operators.charts import build_chart_marks
from platewise.operators.error_bars import mean_ci_by_dish_name
from platewise.operators.menu_figures import impact_quadrants
from platewise.operators.reports import key_observations, menu_report
from platewise.scaling.checkpoints import checkpoint_if_needed
from platewise.schema import DISH_KEY, RESULT_COLUMNS
from platewise.sinks.tables import publish_table

# A report is only split across files if it exceeds this many lines.
_LINES_PER_FILE = 50_000


def refresh_dashboards(
    analysis: DataFrame,
    output: str,
    as_of: date | None = None,
    limits: Limits = DEFAULT_LIMITS,
) -> None:
    """Write the ``charts``, ``error_bars``, ``quadrants``, ``observations`` and ``reports`` tables to ``output``."""
    dishes = checkpoint_if_needed(
        analysis.selectExpr(*DISH_KEY, "dish_name", "selling_price", *RESULT_COLUMNS)
    )
    export_chart_tables(dishes, f"{output}/charts")
    publish_table(mean_ci_by_dish_name(dishes), f"{output}/error_bars")
    publish_table(impact_quadrants(dishes), f"{output}/quadrants")
    publish_table(key_observations(dishes, limits), f"{output}/observations")
    export_reports(dishes, f"{output}/reports", as_of, limits)


def export_chart_tables(analysis: DataFrame, path: str) -> DataFrame:
    """Write the chart marks as Parquet with one ``chart=NAME`` partition per chart, and return the full table.

    All six charts are written and replaced together, so a dashboard never mixes charts from different runs.
    """
    return publish_table(build_chart_marks(analysis), path, partition_by=["chart"])


def export_reports(
    analysis: DataFrame,
    path: str,
    as_of: date | None = None,
    limits: Limits = DEFAULT_LIMITS,
    menus: DataFrame | None = None,
) -> DataFrame:
    """Write all report lines to a table, with each file sorted by menu and line number, and return the table."""
    report_lines = menu_report(analysis, as_of, limits, menus)
    repartitioned = report_lines.repartition(
        "menu_id", *aliased_columns(block=f"line_no div {_LINES_PER_FILE}")
    )
    return publish_table(repartitioned.sortWithinPartitions("menu_id", "line_no"), path)
