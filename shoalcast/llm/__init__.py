"""Operators that prepare text corpora for language-model training.

This package is pickled by value and shipped with each task, so executors need the third-party
dependencies in the `llm` extra but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
