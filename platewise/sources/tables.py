"""Read the input tables in a data directory."""

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from platewise import schema
from platewise.folders import Folder

_log = logging.getLogger(__name__)


class Tables:
    """Reads each table from ``folder/NAME.parquet``, which must be an existing file or directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @cached_property
    def dishes(self) -> DataFrame:
        """Dish sheet rows. The schema is inferred from the files because venues add and omit columns."""
        return self.spark.read.parquet(f"{self.folder}/dishes.parquet")

    @cached_property
    def menus(self) -> DataFrame:
        """Metadata for each dish sheet upload."""
        return self._read("menus", schema.MENUS_SCHEMA)

    @cached_property
    def prices(self) -> DataFrame:
        """Price sheet rows."""
        return self._read("prices", schema.PRICES_SCHEMA)

    @cached_property
    def price_lists(self) -> DataFrame:
        """Metadata for each price sheet upload."""
        return self._read("price_lists", schema.PRICE_LISTS_SCHEMA)

    @cached_property
    def carbon_factors(self) -> DataFrame:
        """Kilograms of CO2e per kilogram of each ingredient."""
        return self._read("carbon_factors", schema.CARBON_FACTORS_SCHEMA)

    @cached_property
    def dish_sales(self) -> DataFrame:
        """Point-of-sale reports of portions sold per dish and week, including corrections."""
        return self._read("dish_sales", schema.DISH_SALES_SCHEMA)

    @cached_property
    def dish_workbooks(self) -> DataFrame:
        """Raw, unparsed dish workbook uploads."""
        return self._read("dish_workbooks", schema.WORKBOOKS_SCHEMA)

    @cached_property
    def price_workbooks(self) -> DataFrame:
        """Raw, unparsed price workbook uploads."""
        return self._read("price_workbooks", schema.WORKBOOKS_SCHEMA)

    def optional(self, name: str) -> DataFrame | None:
        """Return the named table, or log a warning and return None if it does not exist."""
        if Folder(self.spark, f"{self.folder}/{name}.parquet").exists():
            return getattr(self, name)
        _log.warning("%s has no table %s; going on without it.", self.folder, name)
        return None

    def _read(self, name: str, schema_ddl: str) -> DataFrame:
        return self.spark.read.schema(schema_ddl).parquet(
            f"{self.folder}/{name}.parquet"
        )
