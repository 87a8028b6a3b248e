"""Clean, load, validate and analyse the orders that a chain's branches send to head office."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle executor-side helpers by value so the package does not need to be installed on workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
