"""Text preprocessing for language-model training: extraction, deduplication, filtering, packing and sharding.

A document table has an integer ``doc_id`` and a string ``text``. Both may contain duplicates and nulls: null text is
treated as empty, and null IDs are preserved and sort last. Other columns never affect results, regardless of their
names. Functions that report on documents drop those columns, and functions that filter documents pass them through.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
