"""Prepare text corpora for language model training: filter, deduplicate, mix, format and pack.

Nothing else in the library depends on this package. See ``queries`` for examples of each operator.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
