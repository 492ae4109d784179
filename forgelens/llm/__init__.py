"""Operators that prepare a corpus of documents for training a language model.

Nothing else in the library imports this package. Its executor-side code is pickled by value with each job, so
executors need its dependencies installed but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
