"""Text preprocessing for language model training: filtering, deduplication, scans, packing and sharding.

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column. Operators read only
their documented columns, so other columns can have any name. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
