"""Storage capacity planning on Spark: from raw VM telemetry to forecasts and risk levels."""

import sys

from pyspark import cloudpickle

from brimwatch.policy import Policy

__all__ = ["Policy"]

# Pickle by value so that the few functions that run in Python workers are serialized with their
# tasks, and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
