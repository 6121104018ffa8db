"""Operators that turn raw documents, web pages and conversations into training data.

The entry points are in ``jobs``. Nothing outside this package depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
