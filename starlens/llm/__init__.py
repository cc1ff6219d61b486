"""Operators that prepare a text corpus for training language models.

Each module contains one operator or shared helpers; ``queries`` applies the operators to the
tables in a data directory. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Lets executors run the array helpers without having this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
