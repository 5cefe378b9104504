"""Operators for preparing language-model training data.

Each module holds one operator and the job that applies it to the tables of
a folder. Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Python tasks receive these modules' functions by value, so executors need
# only the third-party libraries, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
