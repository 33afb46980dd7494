"""Forecasting models with distributed training on segments of the time series."""

from pyspark import cloudpickle

import stationcast

# Pickle task functions by value so that executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(stationcast)
