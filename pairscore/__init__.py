"""Citation prediction on Spark: from raw paper and pair files to scored, evaluated links."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the NumPy helpers with the tasks that call them, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
