"""Prepare air-sensor readings and forecast hourly pollution with PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize package code with task closures so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
