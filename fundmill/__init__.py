"""Daily market data for exchange-listed funds and their indices, on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side functions by value, so executors need only NumPy and
# PyArrow and no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
