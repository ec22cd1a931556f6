"""Prepare text corpora for language-model training: filtering, deduplication, mixing, sharding and archiving.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy UDFs by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
