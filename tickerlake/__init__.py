"""tickerlake: Spark-native ingestion, market analytics and document analytics for a research desk.

Operators are plain functions from DataFrames to DataFrames. Jobs in ``tickerlake.plans`` read the
stored tables from a folder, compose the operators and return the result without collecting it.
"""

import sys

__version__ = "0.1.0"

# Python run inside tasks (vectorised UDFs, grouped maps) is shipped with the job by value, so
# executors need no installed copy of this package.
try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
