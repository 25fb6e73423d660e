"""Operators that prepare text corpora for language-model training.

Nothing else in the library imports this package. Its task code is pickled by value, so executors need its
dependencies but not this library; code that runs inside a task must not use the library's other packages.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
