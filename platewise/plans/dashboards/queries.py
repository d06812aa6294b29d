"""Queries for per-menu metrics, charts and reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from platewise.jobs.dashboards import export_chart_tables, export_reports
from platewise.operators import error_bars, menu_figures, rankings, reports
from platewise.plans.inputs import (
    load_analysis,
    load_cost_analysis,
    load_footprint_analysis,
)
from platewise.scaling.checkpoints import new_checkpoint_path
from platewise.schema import DISH_KEY

# Reports on the 2025 uploads use a fixed date so that they are reproducible.
YEAR_END_REPORT_DATE = date(2026, 1, 5)


def menu_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean dish cost and carbon footprint per menu."""
    return menu_figures.menu_averages(load_analysis(spark, data_dir))


def profit_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dish's share of its menu's total profit."""
    return menu_figures.profit_share(load_cost_analysis(spark, data_dir))


def impact_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each dish relative to its menu's mean cost and mean carbon footprint."""
    return menu_figures.impact_quadrants(load_analysis(spark, data_dir))


def rank_by_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each menu's dishes by margin, descending."""
    return rankings.rank_by_margin(load_cost_analysis(spark, data_dir))


def rank_by_co2e(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each menu's dishes by carbon footprint, descending."""
    return rankings.rank_by_co2e(load_footprint_analysis(spark, data_dir))


def rank_by_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each menu's dishes by profit, ascending (largest loss first)."""
    return rankings.rank_by_profit(load_cost_analysis(spark, data_dir))


def rank_by_co2e_per_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each menu's dishes by emissions per euro of profit, descending."""
    return rankings.rank_by_co2e_per_profit(load_analysis(spark, data_dir))


def mean_by_dish_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean per dish name for each of a menu's four bar charts."""
    return rankings.mean_by_dish_name(load_analysis(spark, data_dir))


def mean_ci_by_dish_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 95% confidence interval of the mean for each dish name repeated within a menu."""
    return error_bars.mean_ci_by_dish_name(load_analysis(spark, data_dir))


def menu_chart_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the data for every menu's six charts, one table per chart."""
    return export_chart_tables(
        load_analysis(spark, data_dir),
        f"{output or new_checkpoint_path(spark, 'charts')}/charts",
    )


def plain_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dish's flag alongside a plain-text version with symbols replaced by words."""
    return reports.plain_flags(load_analysis(spark, data_dir)).selectExpr(
        *DISH_KEY, "flag", "flag_text"
    )


def report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each dish as the five text cells of a report table row."""
    return reports.report_rows(load_analysis(spark, data_dir))


def key_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count low-margin and high-carbon dishes per menu and summarize the counts as text."""
    return reports.key_observations(load_analysis(spark, data_dir))


def menu_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export every menu's year-end report, one row per report line."""
    path = f"{output or new_checkpoint_path(spark, 'reports')}/reports"
    return export_reports(load_analysis(spark, data_dir), path, YEAR_END_REPORT_DATE)
