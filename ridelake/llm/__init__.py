"""Operators that turn a raw text corpus into training data. Nothing else in the library depends on them.

Document operators take the names of an integer id column and a text column, and read no other
columns. The output id column is always named ``doc_id``. Invalid UTF-8 bytes in the text are
decoded as U+FFFD.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need this package's dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
