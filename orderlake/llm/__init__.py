"""Operators that prepare a text corpus for training language models.

Task code is pickled by value and shipped with each job, so the library does not need to be installed on
the executors. They do need NumPy, pandas, PyArrow, ``regex`` and ``xxhash``.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
