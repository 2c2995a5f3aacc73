"""Market data on Spark: exchange messages to trades, bars, features and forecasts."""

import sys

from pyspark import cloudpickle

from tickloom.session import build_session

__all__ = ["build_session"]
__version__ = "0.3.0"

# Pickle this package's functions by value so that it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
