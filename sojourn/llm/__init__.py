"""Operators that turn a raw text corpus into training data.

Documents are rows with a ``doc_id`` and a ``text``. Unless documented otherwise, an operator
preserves all input rows (including duplicates) and columns, and adds its own columns, replacing any
input column of the same name. Null text is treated as empty. Empty inputs produce empty results.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
