"""Operators that prepare text corpora for language-model training."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with the tasks that call them, so the
# package need only be installed where a job is submitted.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
