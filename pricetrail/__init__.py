"""Spark pipelines that build a history table, a warehouse and reports from daily snapshots of a game price feed."""

import logging
import sys

from pyspark import cloudpickle

logging.getLogger(__name__).addHandler(logging.NullHandler())
# Pickle the package by value so its code ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
