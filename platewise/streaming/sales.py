"""Streaming job for point-of-sale reports, which include corrections and may be late, duplicated or out of order."""

from pyspark.sql import DataFrame, SparkSession

from platewise.functions.columns import aliased_columns, sum_columns
from platewise.functions.rounding import to_hundredths
from platewise.operators.sales import UNBOOKED_REASON_SQL
from platewise.scaling.checkpoints import stored_copy
from platewise.scaling.joins import build_key_range_filter, skew_safe_join
from platewise.schema import DISH_KEY
from platewise.streaming.job import PersistFn, StreamingJob

_VENUE_WEEK_KEY = ["week_start", "venue_id"]
_COUNT_COLUMNS = ["n_first", "n_corrections", "portions"]
_AMOUNT_COLUMNS = {
    "revenue_cents": "selling_price",
    "planned_cost_cents": "total_cost",
    "co2e_hundredths": "co2e_kg",
}


class SalesJournal(StreamingJob):
    """Maintains the daily adjustments to each venue's weekly sales in the ``journal`` table.

    Each report posts its delta from the previously sent report, so a late report also changes its successor's delta.
    The state store holds the report history, keyed by dish and quarter. When a new report arrives, all postings for
    that dish and week are reversed and recomputed. The journal is organized by week, so a batch reads only the
    affected weeks. Reports that cannot be posted are appended to the ``unbooked`` table, once each, with the reason.
    """

    LAYOUTS = {"journal": {"keys": _VENUE_WEEK_KEY}}
    OUTPUT_MODE = "update"

    def __init__(
        self, spark: SparkSession, folder: str, analysis: DataFrame, menus: DataFrame
    ):
        super().__init__(spark, folder)
        self.dishes = stored_copy(
            analysis.select(*DISH_KEY, *_AMOUNT_COLUMNS.values()).sortWithinPartitions(
                "menu_id"
            )
        )
        self.menus = menus.select("menu_id", "venue_id")

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Collect new reports (``fresh``) and prior reports for the same weeks (``before``) per dish and quarter."""
        # In a streaming query, current_timestamp() is the micro-batch timestamp and is stable across retries.
        timestamped = stream.selectExpr(
            "*",
            "trunc(week_start, 'QUARTER') AS quarter",
            "current_timestamp() AS batch",
        )
        previous_expr = "filter(seen, s -> s.batch <> this_batch).report AS earlier"
        restated_expr = "filter(earlier, report -> exists(fresh, other -> other.week_start <=> report.week_start))"
        return (
            timestamped.groupBy(*DISH_KEY, "quarter")
            .agg(
                *aliased_columns(
                    seen="collect_set(struct(struct(week_start, reported_at, portions) AS report, batch))"
                )
            )
            .selectExpr("*", "current_timestamp() AS this_batch")
            .selectExpr("*", previous_expr)
            .selectExpr("*", "array_except(seen.report, earlier) AS fresh")
            .selectExpr(
                *DISH_KEY,
                "fresh",
                f"sort_array(array_distinct({restated_expr})) AS before",
            )
        )

    def apply(self, batch: DataFrame, batch_id: int, persist: PersistFn) -> None:
        sales = batch.where("size(fresh) > 0")
        range_filter = build_key_range_filter(batch, "menu_id")
        enriched = skew_safe_join(
            sales.join(self.dishes.where(range_filter), DISH_KEY, "left"),
            self.menus.where(range_filter),
            ["menu_id"],
        )
        enriched = persist(enriched.selectExpr("*", f"{UNBOOKED_REASON_SQL} AS reason"))

        unbooked = enriched.where("reason IS NOT NULL").selectExpr(
            *DISH_KEY, "inline(fresh)", "reason"
        )
        self.table("unbooked").commit(unbooked, batch_id)
        self.table("journal").merge(
            persist(
                _aggregate_by_day(_build_postings(enriched.where("reason IS NULL")))
            ),
            batch_id,
            _aggregate_by_day,
        )

    def result(self) -> DataFrame:
        amounts = (
            f"try_cast({name} AS BIGINT) AS {name}"
            for name in [*_AMOUNT_COLUMNS, "known_profit_cents"]
        )
        return (
            self.table("journal")
            .read()
            .selectExpr(
                "venue_id", "week_start", "posted_on", *_COUNT_COLUMNS, *amounts
            )
        )


def _build_postings(sales: DataFrame) -> DataFrame:
    updated_history_expr = "sort_array(concat(before, fresh))"
    histories = sales.selectExpr(
        "*", f"stack(2, -1L, before, 1L, {updated_history_expr}) AS (sign, history)"
    )
    reports = histories.selectExpr(
        "*", "posexplode(history) AS (place, report)"
    ).selectExpr(
        "*",
        "report.*",
        "place > 0 AND get(history, place - 1).week_start <=> report.week_start AS corrects",
    )
    delta = "sign * (coalesce(report.portions, 0) - if(corrects, coalesce(get(history, place - 1).portions, 0), 0))"
    return reports.selectExpr(
        *(*_VENUE_WEEK_KEY, "date(reported_at) AS posted_on"),
        *(
            "if(corrects, 0, sign) AS n_first",
            "if(corrects, sign, 0) AS n_corrections",
            f"{delta} AS portions",
        ),
        *(
            f"{delta} * {to_hundredths(source_column)} AS {name}"
            for name, source_column in _AMOUNT_COLUMNS.items()
        ),
    )


def _aggregate_by_day(postings: DataFrame) -> DataFrame:
    # Each window partition (venue and week) has only one row per reporting day.
    running_profit = "sum(revenue_cents - planned_cost_cents) OVER (PARTITION BY week_start, venue_id ORDER BY posted_on)"
    daily_totals = postings.groupBy(*_VENUE_WEEK_KEY, "posted_on").agg(
        *sum_columns([*_COUNT_COLUMNS, *_AMOUNT_COLUMNS])
    )
    return daily_totals.selectExpr("*", f"{running_profit} AS known_profit_cents")
