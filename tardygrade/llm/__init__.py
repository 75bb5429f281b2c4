"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only the third-party packages, not this one.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
