"""A PySpark warehouse and analytics library for daily market bars."""

import sys

from pyspark import cloudpickle

from barmart.runtime import build_session
from barmart.sources.warehouse import Warehouse

# Pickle the NumPy kernels by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["Warehouse", "build_session"]
