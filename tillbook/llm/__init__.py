"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this package. Its Python helpers are pickled by value with the
tasks that use them, so executors only need the third-party dependencies installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
