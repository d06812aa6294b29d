"""Access to the input tables in a corpus directory."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


class Corpus:
    """Reads each table from ``folder/NAME.parquet``, which may be a file or a directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @cached_property
    def documents(self) -> DataFrame:
        """Corpus documents, with the columns in ``DOCUMENT_COLUMNS``."""
        return self._read("documents")

    @cached_property
    def labels(self) -> DataFrame:
        """Labels for annotated documents: ``doc_id`` and the 0/1 flags ``quality`` and ``toxic``."""
        return self._read("labels")

    @cached_property
    def benchmark(self) -> DataFrame:
        """Evaluation items that must be excluded from the training data: ``item_id`` and ``text``."""
        return self._read("benchmark")

    @cached_property
    def pages(self) -> DataFrame:
        """Raw web pages: ``page_id``, ``url`` and ``html``."""
        return self._read("pages")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")
