"""Retail data jobs for Spark: sales catalog, product search, carts and orders."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run on executors by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
