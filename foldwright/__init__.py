"""Feature engineering and automated model search for large tables, on Spark."""

import sys

from pyspark import cloudpickle

from foldwright.models.catalog import SizeGate
from foldwright.models.early_stopping import EarlyStopping
from foldwright.models.training import ModelSizes
from foldwright.plans.backtest import backtest
from foldwright.sources.datasets import Dataset, with_row_order

__all__ = [
    "Dataset",
    "EarlyStopping",
    "ModelSizes",
    "SizeGate",
    "backtest",
    "with_row_order",
]

# Pickle the few executor-side helpers by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
