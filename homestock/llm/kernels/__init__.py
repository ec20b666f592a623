"""NumPy text-processing kernels that run inside Spark tasks on batches of a few megabytes."""

import sys

from pyspark import cloudpickle

# Pickle by value to ship this code with each task, so executors need its dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
