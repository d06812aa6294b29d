"""Incrementally maintained tables. Each query backfills its job from the data directory and returns the result."""

from pyspark.sql import DataFrame, SparkSession

from platewise import schema
from platewise.jobs.archive import MonthlyArchive
from platewise.plans.inputs import load_analysis
from platewise.scaling.checkpoints import new_checkpoint_path
from platewise.sources.tables import Tables
from platewise.streaming.dishes import FlagAlerts, MenuObservations
from platewise.streaming.menus import CurrentMenus, WeeklyFlags
from platewise.streaming.sales import SalesJournal
from platewise.streaming.workbooks import WorkbookUploads
