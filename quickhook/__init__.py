"""Quickhook: Spark features, models and scorecards for estimating the cost of each pitching decision."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
