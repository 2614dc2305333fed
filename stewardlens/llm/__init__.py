"""Prepare a text corpus for language-model training: deduplication, filtering, scoring, formatting and packing.

Operators take DataFrames and return DataFrames. `plans` applies each operator to the tables in a directory. Nothing
else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need NumPy and Arrow but do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
