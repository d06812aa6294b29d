"""Text formatting for menu reports."""

from datetime import date

from pyspark.sql import DataFrame

from platewise.functions.columns import literal, aliased_columns
from platewise.functions.metrics import DEFAULT_LIMITS, Limits
from platewise.operators.analysis import dish_summary
from platewise.scaling.checkpoints import checkpoint_if_needed
from platewise.scaling.ordered import with_row_number
from platewise.schema import DISH_KEY

# Static report text.
TITLE = "Dish Analysis Report"
TABLE_HEADING = "Dish Summary"
TABLE_HEADERS = ["Dish Name", "Cost (€)", "Margin (%)", "CO₂e (kg)", "Flags"]
OBSERVATIONS_HEADING = "Key Observations"

# Plain-text replacements for flag symbols.
SYMBOL_LABELS = {"⚠️": "Warning", "🌍": "High CO2"}

TABLE_CELL_COLUMNS = ["name_text", "cost_text", "margin_text", "co2e_text", "flag_text"]


def format_date_line(as_of: date | None = None) -> str:
    """Format the date line shown below the title, defaulting to today."""
    return f"Date: {as_of or date.today():%B %d, %Y}"


def plain_flags(analysis: DataFrame) -> DataFrame:
    """Add ``flag_text``, the flag with its symbols replaced by text labels."""
    flag_expr = "flag"
    for symbol, label in SYMBOL_LABELS.items():
        flag_expr = f"replace({flag_expr}, {literal(symbol)}, {literal(label)})"
    return analysis.selectExpr("*", f"{flag_expr} AS flag_text")


def report_rows(analysis: DataFrame) -> DataFrame:
    """Format each dish as the five text cells of the report table."""
    return plain_flags(analysis).selectExpr(
        *DISH_KEY,
        "dish_name AS name_text",
        "concat('€', format_number(total_cost, '0.00')) AS cost_text",
        "concat(format_number(margin_pct, '0.0#'), '%') AS margin_text",
        "concat(format_number(co2e_kg, '0.0#'), 'kg') AS co2e_text",
        "flag_text",
    )


def key_observations(analysis: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Count the low-margin and high-carbon dishes per menu, with a summary sentence for each count."""
    return compute_report_totals(analysis, limits).drop("n_dishes")


def compute_report_totals(
    analysis: DataFrame, limits: Limits = DEFAULT_LIMITS, menus: DataFrame | None = None
) -> DataFrame:
    """Return ``key_observations`` plus ``n_dishes``. If ``menus`` is given, return a row for each, even if empty."""
    count_aggs = {
        "n_dishes": "count(*)",
        "n_low_margin": f"count_if({limits.low()})",
        "n_high_co2e": f"count_if({limits.high()})",
    }
    counts = analysis.groupBy("menu_id").agg(*aliased_columns(**count_aggs))
    if menus is not None:
        counts = (
            menus.select("menu_id")
            .join(counts, "menu_id", "left")
            .fillna(0, list(count_aggs))
        )
    return counts.selectExpr(
        "*",
        f"concat('• ', n_low_margin, ' dish(es) have a margin below {limits.min_margin:g}%') AS low_text",
        f"concat('• ', n_high_co2e, ' dish(es) exceed {limits.max_co2e:g}kg CO₂e emissions') AS high_text",
    )


def menu_report(
    analysis: DataFrame,
    as_of: date | None = None,
    limits: Limits = DEFAULT_LIMITS,
    menus: DataFrame | None = None,
) -> DataFrame:
    """Build each menu's report as one row per numbered line, so that large reports stay distributed.

    Pass the full ``menus`` table to also generate reports for menus with no dishes.
    """
    dishes = checkpoint_if_needed(dish_summary(analysis))
    header_lines = [
        ("title", literal(TITLE)),
        ("date", literal(format_date_line(as_of))),
        ("heading", literal(TABLE_HEADING)),
        ("header", literal("|".join(TABLE_HEADERS))),
    ]
    footer_lines = [
        ("heading", literal(OBSERVATIONS_HEADING)),
        ("observation", "low_text"),
        ("observation", "high_text"),
    ]

    cells = ", ".join(f"coalesce({cell}, '')" for cell in TABLE_CELL_COLUMNS)
    table = with_row_number(report_rows(dishes), ["menu_id"], ["row_no"]).selectExpr(
        "menu_id",
        f"position + {len(header_lines)} AS line_no",
        "'dish' AS kind",
        f"concat_ws('|', {cells}) AS text",
    )

    lines = [
        f"{n}L, '{kind}', {text}" for n, (kind, text) in enumerate(header_lines, 1)
    ]
    lines += [
        f"n_dishes + {n}, '{kind}', {text}"
        for n, (kind, text) in enumerate(footer_lines, len(header_lines) + 1)
    ]
    totals = compute_report_totals(dishes, limits, menus)
    return table.union(
        totals.selectExpr("menu_id", f"stack({len(lines)}, {', '.join(lines)})")
    )
