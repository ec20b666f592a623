"""NumPy kernels that run inside Spark tasks. Callers are responsible for bounding the input size."""

import sys

from pyspark import cloudpickle

# Pickle the kernels by value so that executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
