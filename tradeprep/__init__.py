"""Transform raw token sales and daily exchange rates into analysis-ready tables with Spark."""

import sys

from pyspark import cloudpickle

from tradeprep.config import BuildConfig, Study
from tradeprep.dataset import Dataset
from tradeprep.sources.warehouse import Warehouse

__all__ = ["BuildConfig", "Dataset", "Study", "Warehouse"]

# Pickle the few NumPy helpers used in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
