"""Zonal statistics on Spark: temperature, tree canopy and built surface per polygon, from rasters stored as tables."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy kernels by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
