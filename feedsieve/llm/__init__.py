"""Operators that prepare a text corpus for language model training. See this package's README.md.

Each operator requires the columns listed in its docstring and ignores any others. Operators that
filter or rewrite documents preserve all input columns, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
