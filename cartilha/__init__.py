"""Cartilha: a Spark lakehouse that tracks municipal literacy rates against their targets."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
