"""Operators that turn a web-scale text corpus into training data; see ``README.md`` here."""

import sys

from pyspark import cloudpickle

# Pickle helpers by value so they ship with each task and executors don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
