"""Text corpus preparation for language model training.

The operators filter, deduplicate, decontaminate, scan, tokenize, shard and search documents. They
read only the columns they reference, so extra columns are safe regardless of name. Nothing else in
the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need its dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
