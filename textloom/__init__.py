"""textloom: text analytics on Spark DataFrames.

Profile review ratings and post engagement, mine phrases by sentiment or
author, build TF-IDF features and find similar texts with a scalable cosine
similarity join.  Functions take and return DataFrames or Columns.
"""

import sys

__version__ = "0.1.0"

try:
    # Ship the few Python functions that run inside tasks (Arrow-batched
    # helpers) by value, so executors need no installed copy of this package.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
