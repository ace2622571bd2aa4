"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame and the names of its input columns. Other columns may have any name.
An output column overwrites any existing column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need its dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
