"""Operators that turn a raw text corpus into training data for language models.

Nothing else in cardlens depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so executors do not need cardlens installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
