"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface and the job that applies
it to a folder of tables (``documents``, ``labels``, ``conversations``,
``embeddings`` as Parquet).
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the job, so workers need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
