"""Menu profitability and carbon footprint analysis on Spark."""

import sys

from pyspark import cloudpickle

from platewise.functions.metrics import Limits
from platewise.operators.analysis import analyze_dishes
from platewise.session import build_session
from platewise.sources.tables import Tables

__all__ = ["Limits", "Tables", "analyze_dishes", "build_session"]

# Pickle the few executor-side Python helpers by value, so this package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
