"""Operators that prepare a text corpus for training a language model: filter, deduplicate, score, mix and pack.

Each takes a DataFrame with ``doc_id`` and ``text`` and returns only its own output columns, so extra input
columns can't cause name collisions. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
