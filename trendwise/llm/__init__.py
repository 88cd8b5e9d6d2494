"""Operators that prepare text and embeddings as training data.

Each module holds one operator with its own interface; ``queries`` applies
them to a folder of tables with the parameters used in production.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with each job, which
# therefore need no copy of it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
