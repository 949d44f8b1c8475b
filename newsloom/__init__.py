"""A news warehouse on Spark: land feeds as JSON, load them into a star schema, report on it."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
