"""Operators for preparing training data from large text corpora. Nothing else in the library depends on them."""

import sys

from pyspark import cloudpickle

# Ship this package's code with task closures so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
