"""Text preprocessing for language model training: extraction, filtering, deduplication, redaction and packing."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
