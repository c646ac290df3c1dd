"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. `popstrata.llm.queries` applies each operator to a directory
of corpus tables, and `popstrata.llm.documents` defines the rules shared by all operators.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and needn't be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
