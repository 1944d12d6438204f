"""Operators that prepare a corpus of web pages and documents for training language models.

The rest of the library does not depend on this package. Its task code is pickled by value and shipped with each job,
so executors need only NumPy, PyArrow, pandas, ``xxhash`` and ``tokenizers``.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
