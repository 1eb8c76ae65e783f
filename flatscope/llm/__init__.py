"""LLM training data preparation: extraction, filtering, near-deduplication, search, packing and sharding.

The rest of flatscope does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
