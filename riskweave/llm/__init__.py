"""Text corpus preprocessing for language-model training: filtering, deduplication, decontamination and tokenisation.

Operators take DataFrames with ``doc_id`` and ``text`` columns. Other columns, regardless of name, are ignored or, in
operators that return documents, passed through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
