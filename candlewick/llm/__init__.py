"""Training-data operators over tables of texts, pages, conversations and vectors.

Each module holds one operator with its own interface; ``queries`` applies
them to whole tables.  Functions sent to Python workers are serialized by
value, so executors need not have this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
