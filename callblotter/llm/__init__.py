"""Operators that prepare a text corpus for training language models.

Each operator takes DataFrames and has its own module; `jobs` applies them to the tables in a data
directory. Documents have the columns `doc_id` and `text`. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need NumPy and PyArrow but not the package itself installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
