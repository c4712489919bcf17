"""Operators that prepare a text corpus for training language models.

They take DataFrames with an integer ``doc_id`` column and a ``text`` column. Nothing else in the library depends
on them.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need its third-party dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
