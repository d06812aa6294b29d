"""Append-only archive of analysed uploads, partitioned by upload month.

Each run writes its own subpartition under every month it has dishes for and never rewrites existing data. A run
becomes visible only once it is committed to the ledger, so partial output from a failed run is never read.
"""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from platewise.functions.calendar import format_month
from platewise.functions.columns import aliased_columns, sum_columns
from platewise.functions.metrics import DEFAULT_LIMITS, Limits
from platewise.operators.analysis import analyze_selected_menus
from platewise.operators.menu_figures import build_additive_aggregates
from platewise.scaling.checkpoints import Steps
from platewise.scaling.joins import skew_safe_join
from platewise.sinks.stored_table import StoredTable

_COLUMNS = {
    "menu_id": "BIGINT",
    "row_no": "BIGINT",
    "dish_name": "STRING",
    "selling_price": "DOUBLE",
    "co2e_kg": "DOUBLE",
    "total_cost": "DOUBLE",
    "margin_pct": "DOUBLE",
    "profit": "DOUBLE",
    "co2e_per_profit": "DOUBLE",
    "flag": "STRING",
    "late": "BOOLEAN",
    "upload_month": "STRING",
    "run": "STRING",
}


class MonthlyArchive:
    """Archive at ``base_path``, with dish rows in ``dishes/upload_month=...`` and committed uploads in ``ledger``."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self._dishes_path = f"{base_path}/dishes"
        self._ledger = StoredTable(spark, f"{base_path}/ledger")

    def add(
        self,
        dishes: DataFrame,
        menus: DataFrame,
        prices: DataFrame | None = None,
        factors: DataFrame | None = None,
        received_by: datetime | None = None,
        limits: Limits = DEFAULT_LIMITS,
    ) -> None:
        """Analyse and append the uploads that have not been archived yet.

        ``received_by`` is an inclusive cutoff; later arrivals are left for a future run. Without it, all uploads
        are processed, and those missing from ``menus`` are written to the ``unknown`` month partition.
        """
        if received_by is None:
            pending_menus = menus.join(
                dishes.selectExpr("menu_id").distinct(), "menu_id", "right"
            )
        else:
            pending_menus = menus.where(f"received_at <= TIMESTAMP_NTZ '{received_by}'")
        batch_id = self._ledger.next_batch_id()
        run_id = f"run-{uuid.uuid4().hex}"
        archived_menus = self._ledger.read_before(batch_id)
        if archived_menus is not None:
            pending_menus = pending_menus.join(archived_menus, "menu_id", "anti")

        with Steps(self.spark) as steps:
            pending_menus = steps.store(pending_menus)
            menu_metadata = pending_menus.selectExpr(
                "menu_id",
                f"coalesce({format_month('uploaded_at')}, 'unknown') AS upload_month",
                f"coalesce({format_month('received_at')} > upload_month, false) AS late",
                f"'{run_id}' AS run",
            )
            analysis = skew_safe_join(
                analyze_selected_menus(dishes, prices, factors, pending_menus, limits),
                menu_metadata,
                ["menu_id"],
            )
            # Rebalance to coalesce a small month into one file and split a large month across many tasks.
            rebalanced = analysis.selectExpr(*_COLUMNS).hint(
                "rebalance", "upload_month"
            )
            rebalanced.write.parquet(
                self._dishes_path, mode="append", partitionBy=["upload_month", "run"]
            )
        self._ledger.commit(
            self._all_files()
            .where(f"run = '{run_id}'")
            .selectExpr("menu_id", "run")
            .distinct(),
            batch_id,
        )

    def dishes(self) -> DataFrame:
        """Return all committed dishes with their ``upload_month`` and a ``late`` flag for uploads received in a later month."""
        committed_runs = self._ledger.read().selectExpr("run").distinct()
        return skew_safe_join(self._all_files(), committed_runs, ["run"], "semi").drop(
            "run"
        )

    def monthly_totals(self) -> DataFrame:
        """Return menu and dish counts and cost and CO2e totals per upload month."""
        aggregates = {
            **build_additive_aggregates(),
            "n_flagged": "count_if(flag <> '')",
        }
        menu_totals = (
            self.dishes()
            .groupBy("upload_month", "menu_id", "late")
            .agg(*aliased_columns(**aggregates))
        )
        month_totals = menu_totals.groupBy("upload_month").agg(
            *aliased_columns(n_menus="count(*)", n_late_menus="count_if(late)"),
            *sum_columns(aggregates),
        )
        return month_totals.selectExpr(
            "upload_month",
            "n_menus",
            "n_late_menus",
            "n_dishes",
            "n_flagged",
            "try_cast(cost_cents AS BIGINT) AS cost_cents",
            "try_cast(co2e_hundredths AS BIGINT) AS co2e_hundredths",
        )

    def _all_files(self) -> DataFrame:
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in _COLUMNS.items()
        )
        return self.spark.read.schema(schema).parquet(self._dishes_path)
