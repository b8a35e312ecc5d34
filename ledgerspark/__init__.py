"""Card and bank transaction analytics for many accounts, on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the few NumPy helpers with their tasks so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
