"""Prepare text corpora for language model training.

Operators take and return DataFrames. Unless documented otherwise, they return one row per input row
(including duplicates), treat null text as empty, and preserve input columns except those overwritten by
an output column of the same name. Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
