"""Streaming jobs for dish rows. Duplicate rows may arrive after an arbitrary delay."""

from pyspark.sql import DataFrame, SparkSession

from platewise.functions.metrics import DEFAULT_LIMITS, Limits
from platewise.operators.analysis import analyze_dishes, explode_dish_warnings
from platewise.operators.menu_figures import AVERAGE_EXPRS, aggregate_menu_totals
from platewise.operators.prices import (
    filter_prices_for_menus,
    materialize_latest_prices,
)
from platewise.scaling.joins import skew_safe_join, rows_for
from platewise.schema import DISH_KEY
from platewise.streaming.job import PersistFn, StreamingJob
from platewise.streaming.stateful import StatefulJob


class DishJob(StreamingJob):
    """Deduplicates incoming dishes and analyzes them against static menus, prices and carbon factors."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        menus: DataFrame,
        prices: DataFrame | None = None,
        factors: DataFrame | None = None,
        limits: Limits = DEFAULT_LIMITS,
    ):
        super().__init__(spark, folder)
        self.menus = menus
        self.prices = materialize_latest_prices(prices)
        self.factors = factors
        self.limits = limits

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Deduplicate by dish key. State is keyed per dish, so even the largest menu is spread across partitions."""
        return stream.dropDuplicates(DISH_KEY)

    def analyze(self, batch: DataFrame, keep: PersistFn) -> DataFrame:
        """Return the dishes in the micro-batch with their analysis columns."""
        menus = keep(rows_for(self.menus, batch, ["menu_id"]))
        return analyze_dishes(
            batch,
            filter_prices_for_menus(menus, self.prices),
            self.factors,
            menus,
            self.limits,
        )


class FlagAlerts(DishJob):
    """Appends one alert per dish and warning to the ``alerts`` table."""

    def apply(self, batch: DataFrame, batch_id: int, keep: PersistFn) -> None:
        venues = rows_for(self.menus.select("menu_id", "venue_id"), batch, ["menu_id"])
        alerts = skew_safe_join(
            explode_dish_warnings(self.analyze(batch, keep), self.limits),
            venues,
            ["menu_id"],
        ).selectExpr(
            *DISH_KEY,
            "reason",
            "venue_id",
            "dish_name",
            "if(reason = 'low_margin', margin_pct, co2e_kg) AS value",
        )
        self.table("alerts").commit(alerts, batch_id)

    def result(self) -> DataFrame:
        return self.table("alerts").read()


class MenuObservations(DishJob, StatefulJob):
    """Maintains each menu's counts, averages and lowest-margin dish in the ``menus`` table.

    State holds one key per dish and a few totals per menu, which are partially aggregated before the shuffle.
    """

    TABLE = "menus"
    LAYOUTS = {TABLE: {"keys": ["menu_id"]}}
    FIGURES = ["selling_price", "total_cost", "co2e_kg", "margin_pct"]
    ARRIVALS = f"menu_id BIGINT, row_no BIGINT, {', '.join(f'{name} DOUBLE' for name in FIGURES)}"

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Defer deduplication to ``fold``, which also removes duplicates caused by batch retries."""
        return stream

    def arrivals(self, batch: DataFrame, batch_id: int, keep: PersistFn) -> DataFrame:
        return self.analyze(batch, keep).select(*DISH_KEY, *self.FIGURES)

    def fold(self, dish_metrics: DataFrame) -> DataFrame:
        min_margin_expr = (
            "min(if(margin_pct IS NULL, NULL, struct(margin_pct, row_no)))"
        )
        return aggregate_menu_totals(
            dish_metrics.dropDuplicates(DISH_KEY), self.limits, worst=min_margin_expr
        )

    def result(self) -> DataFrame:
        return (
            self.table(self.TABLE)
            .read()
            .selectExpr(
                "menu_id",
                "n_dishes",
                "n_low AS n_low_margin",
                "n_high AS n_high_co2e",
                *AVERAGE_EXPRS,
                "worst.margin_pct AS worst_margin_pct",
                "worst.row_no AS worst_row_no",
            )
        )
