"""Operators that turn web pages and raw documents into training data for language models.

Nothing else in the library depends on this package. Its task code is pickled by value, so
executors need only NumPy, PyArrow, xxhash and sentencepiece.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
