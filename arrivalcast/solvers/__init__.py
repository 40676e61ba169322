"""Fixed-size linear algebra that executors run on each series after Spark has aggregated its history.

This package depends only on NumPy and Arrow and imports nothing from the rest of the library. It is pickled
by value with the tasks that use it, so the library does not have to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
