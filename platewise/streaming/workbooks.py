"""Streaming job that analyzes spreadsheets as they are uploaded."""

from pyspark.sql import DataFrame, SparkSession

from platewise.functions.columns import aliased_columns
from platewise.functions.metrics import DEFAULT_LIMITS, Limits
from platewise.jobs.uploads import analyze_uploads, get_quarantined_files
from platewise.operators.menu_figures import AVERAGE_EXPRS, build_additive_aggregates
from platewise.scaling.joins import rows_for
from platewise.streaming.job import PersistFn, StreamingJob


class WorkbookUploads(StreamingJob):
    """Appends dishes to ``analysis``, rejected files to ``quarantine`` and one summary row per file to ``results``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        price_files: DataFrame | None = None,
        factors: DataFrame | None = None,
        limits: Limits = DEFAULT_LIMITS,
    ):
        super().__init__(spark, folder)
        self.price_files = price_files
        self.factors = factors
        self.limits = limits

    def apply(self, batch: DataFrame, batch_id: int, persist: PersistFn) -> None:
        price_files = (
            None
            if self.price_files is None
            else rows_for(self.price_files, batch, ["upload_id"])
        )
        uploads = analyze_uploads(
            self.spark, batch, price_files, self.factors, self.limits
        )
        analysis = persist(uploads.analysis)
        self.table("analysis").commit(analysis, batch_id)
        self.table("quarantine").commit(
            get_quarantined_files(batch, uploads.dish_files), batch_id
        )

        totals = analysis.groupBy("upload_id").agg(
            *aliased_columns(**build_additive_aggregates(self.limits))
        )
        results = uploads.dish_files.files.join(totals, "upload_id", "left").selectExpr(
            "upload_id",
            "status",
            "coalesce(n_dishes, 0) AS n_dishes",
            "coalesce(n_low, 0) AS n_low_margin",
            "coalesce(n_high, 0) AS n_high_co2e",
            *AVERAGE_EXPRS,
        )
        self.table("results").commit(results, batch_id)

    def result(self) -> DataFrame:
        return self.table("results").read()
