"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this package, so it can be left out of an installation.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only the third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
