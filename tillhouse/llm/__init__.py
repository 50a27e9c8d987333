"""Text preprocessing for language model training: filtering, deduplication, redaction, tokenization and sharding.

Unless an operator states otherwise, *documents* are rows with ``doc_id`` (long) and ``text`` columns, and null
text is treated as empty. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so the library does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
