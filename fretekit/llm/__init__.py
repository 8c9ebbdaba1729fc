"""Preparation of text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame that
scales with Spark's partitions.  ``queries`` applies the operators to the tables
of a data folder.
"""

import sys

from pyspark import cloudpickle

# The operators' own code is sent along with their tasks, so workers do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
