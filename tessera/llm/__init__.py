"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface; ``jobs`` applies
them to stored tables. Functions that run inside Spark tasks are shipped to
the executors by value, so executors need no installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
