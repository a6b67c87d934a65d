"""Fraud-model features and data profiles for payment tables, built on Spark."""

import sys

from pyspark import cloudpickle

from riskloom.config import FeatureConfig

__all__ = ["FeatureConfig"]
__version__ = "0.1.0"

# Pickle the NumPy kernels by value with their tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
