"""Spark jobs that prepare, train, score and evaluate tabular, time series and image models."""

import sys

from pyspark import cloudpickle

# Serialise the NumPy helpers with the tasks that use them, so executors don't need tabkit installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
