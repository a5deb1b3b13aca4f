"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Its operators take DataFrames, and
:mod:`courtlens.llm.queries` applies them to the tables in a directory.
"""

import sys

from pyspark import cloudpickle

# Pickle Python worker functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
