"""Operators that prepare text corpora for language-model training.

Each module holds one operator over plain DataFrames; ``queries`` applies them to the tables
``documents``, ``pages``, ``benchmark`` and ``labels`` of a corpus folder.
"""

import sys

from pyspark import cloudpickle

# The functions that run inside tasks travel with each query, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
