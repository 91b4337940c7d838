"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own docstring; ``queries`` applies
them to the tables of an input folder. Nothing else in the package imports
this subpackage.
"""

import sys

from pyspark.cloudpickle.cloudpickle import register_pickle_by_value

# Functions of this subpackage travel with the tasks that call them, so
# executors need not have it installed.
register_pickle_by_value(sys.modules[__name__])
