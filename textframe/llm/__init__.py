"""Operators that prepare text for training language models.

Each module holds one operator over a DataFrame of texts or vectors;
``jobs`` applies them to the tables of a data folder.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the Python workers by value, so a job
# doesn't need the package installed on every node.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
