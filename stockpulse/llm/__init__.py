"""Operators that prepare text collections for training language models.

Each module holds one operator: a function from a table of documents (or urls)
to a DataFrame. Text work runs inside Spark tasks on Arrow batches; joins,
grouping and ranking are Spark's.
"""

import sys

from pyspark import cloudpickle

# Tasks carry the functions they run, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
