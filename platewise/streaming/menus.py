"""Streaming jobs for menu uploads, which may arrive long after they were sent."""

from pyspark.sql import DataFrame, SparkSession

from platewise.functions.calendar import week_start
from platewise.functions.columns import aliased_columns
from platewise.functions.metrics import DEFAULT_LIMITS, Limits
from platewise.operators.analysis import analyze_selected_menus
from platewise.operators.menu_figures import aggregate_menu_totals
from platewise.operators.prices import materialize_latest_prices
from platewise.operators.revisions import MENU_FILE_KEY, get_latest_menus
from platewise.scaling.joins import skew_safe_join
from platewise.streaming.job import PersistFn, StreamingJob


class UploadJob(StreamingJob):
    """Analyzes incoming uploads against static dishes, prices and carbon factors."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dishes: DataFrame,
        prices: DataFrame | None = None,
        factors: DataFrame | None = None,
        limits: Limits = DEFAULT_LIMITS,
    ):
        super().__init__(spark, folder)
        self.dishes = dishes
        self.prices = materialize_latest_prices(prices)
        self.factors = factors
        self.limits = limits

    def analyze(self, uploads: DataFrame) -> DataFrame:
        """Return the analyzed dishes for the given uploads."""
        return analyze_selected_menus(
            self.dishes, self.prices, self.factors, uploads, self.limits
        )


class CurrentMenus(UploadJob):
    """Maintains the ``current`` table, where a newer upload replaces all dishes with the same venue and file name.

    Each menu also has a metadata row with a null ``row_no`` that records its current version. This lets an
    upload with no dishes still supersede older uploads, and a single commit updates both dishes and metadata.
    """

    LAYOUTS = {"current": {"keys": MENU_FILE_KEY}}
    RESULTS = ["dish_name", "total_cost", "margin_pct", "co2e_kg", "flag"]

    def apply(self, batch: DataFrame, batch_id: int, persist: PersistFn) -> None:
        table = self.table("current")
        latest = get_latest_menus(batch)
        existing = table.rows_for(batch, MENU_FILE_KEY, batch_id)
        if existing is not None:
            version_expr = "struct(uploaded_at, menu_id)"
            existing = existing.where("row_no IS NULL").selectExpr(
                *MENU_FILE_KEY, f"{version_expr} AS held"
            )
            latest = latest.join(existing, MENU_FILE_KEY, "left").where(
                f"held IS NULL OR {version_expr} > held"
            )
        latest = persist(latest)

        metadata = latest.selectExpr(*MENU_FILE_KEY, "menu_id", "uploaded_at")
        dishes = skew_safe_join(
            self.analyze(latest).selectExpr("menu_id", "row_no", *self.RESULTS),
            metadata,
            ["menu_id"],
        )
        table.commit(dishes.unionByName(metadata, allowMissingColumns=True), batch_id)

    def result(self) -> DataFrame:
        df = self.table("current").read()
        return df.where("row_no IS NOT NULL").selectExpr(
            *MENU_FILE_KEY, "row_no", "menu_id", *self.RESULTS
        )


class WeeklyFlags(UploadJob):
    """Maintains counts of uploads, venues and flagged dishes per upload week in the ``weeks`` table.

    The append-only ``venue_weeks`` table tracks the venues already counted in each week, so ``n_venues`` is exact.
    """

    LAYOUTS = {
        "weeks": {"keys": ["week_start"]},
        "venue_weeks": {"sort_by": "week_start"},
    }
    COUNTS = ["n_uploads", "n_venues", "n_late", "n_dishes", "n_low", "n_high"]

    def apply(self, batch: DataFrame, batch_id: int, persist: PersistFn) -> None:
        uploads = batch.selectExpr(
            "*",
            f"{week_start('uploaded_at')} AS week_start",
            "1L AS n_uploads",
            f"bigint({week_start('received_at')} > week_start) AS n_late",
        )
        venue_weeks_table = self.table("venue_weeks")
        new_venue_weeks = uploads.selectExpr("week_start", "venue_id").distinct()
        existing = venue_weeks_table.rows_for(
            uploads, new_venue_weeks.columns, batch_id
        )
        if existing is not None:
            new_venue_weeks = new_venue_weeks.join(
                existing, new_venue_weeks.columns, "anti"
            )
        venue_weeks_table.commit(new_venue_weeks, batch_id)

        increments = uploads.join(
            aggregate_menu_totals(self.analyze(batch), self.limits), "menu_id", "left"
        ).unionByName(
            new_venue_weeks.selectExpr("week_start", "1L AS n_venues"),
            allowMissingColumns=True,
        )
        self.table("weeks").merge(
            persist(self._by_week(increments)), batch_id, self._by_week
        )

    def result(self) -> DataFrame:
        return self.table("weeks").read()

    def _by_week(self, counts: DataFrame) -> DataFrame:
        return counts.groupBy("week_start").agg(
            *aliased_columns(
                **{name: f"coalesce(sum({name}), 0)" for name in self.COUNTS}
            )
        )
