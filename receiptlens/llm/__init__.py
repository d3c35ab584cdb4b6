"""Operators that prepare text corpora for training language models.

Every module holds one operator as functions on DataFrames, and a ``run_*``
entry point of (spark, data_dir) that applies it to the whole table.
"""

import sys

from pyspark import cloudpickle

# Executors get the Python functions themselves, so they need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
