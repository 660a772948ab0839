"""NumPy kernels that Spark tasks apply to grouped fund data.

The kernels are pickled by value, so the package does not need to be installed on the executors.
For this to work, they must not import anything from the rest of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
