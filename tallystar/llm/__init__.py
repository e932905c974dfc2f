"""Training data preparation for language models: filtering, deduplication, scoring, mixing and packing."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need NumPy and Arrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
