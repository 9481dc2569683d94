"""Boosted-tree regression: model families, tuning, evaluation and the model registry.

Executor-side training code is pickled by value with each task, so this library does not need to be
installed on the executors.
"""

import sys

from pyspark import cloudpickle

from shoalcast.functions import expressions

cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(expressions)
