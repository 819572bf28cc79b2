"""Operators that prepare text corpora and vectors for language-model training.

Each module holds one operator with its own general interface; :mod:`crowdsift.llm.queries` runs
every operator over whole tables in a folder. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python on executors are sent with their code, so executors need no copy of
# this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
