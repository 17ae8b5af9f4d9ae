"""Fare-card tap processing for a bus network, built on PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle task code by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
