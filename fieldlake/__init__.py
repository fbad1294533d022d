"""Spark jobs that turn landed field-monitoring data into warehouse tables and lake files."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the few helpers that run inside tasks by value, so executors don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
