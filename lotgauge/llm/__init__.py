"""Operators that turn a raw text corpus into training data for language models.

Each operator takes DataFrames. ``queries`` applies them to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
