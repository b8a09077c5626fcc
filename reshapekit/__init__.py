"""Load CSV, JSON and text with runtime schemas and reshape nested data with PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle this package by value so the few functions that run in Python workers are serialized
# with the task. Executors then only need PySpark and PyArrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
