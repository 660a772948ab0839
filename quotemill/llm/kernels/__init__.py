"""Executor-side routines that Spark tasks apply to texts or groups of rows.

These modules are pickled by value and shipped with the job, so quotemill does not need to be
installed on the executors. For that to work, they must not import any quotemill module outside
this subpackage.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
