"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface over DataFrames;
``queries`` applies them to a folder of tables. Functions that run inside
tasks are shipped by value, so executors need no copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
