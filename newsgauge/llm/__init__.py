"""Operators that turn a text corpus into training data for language models.

The rest of the library does not depend on this package. See its ``README.md`` for an overview.
"""

import sys

from pyspark import cloudpickle

# Serialize this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
