"""Text corpus preparation for language model training: filtering, scoring, deduplication and packing.

Operators take DataFrames of documents with an integer ``doc_id`` and a ``text`` column. They read no other columns
unless documented, so extra columns never cause name collisions. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
