"""Operators that turn a table of raw documents into training data for language models.

Documents have `doc_id` and `text` columns; some operators also need `lang` or `source`. No operator assumes that
IDs are unique or that values are non-null. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
