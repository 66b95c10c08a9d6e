"""Text corpus preprocessing for language model training.

The operators take and return DataFrames; `queries` applies each of them to a corpus table.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
