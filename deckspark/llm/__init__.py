"""Prepare web pages, documents and conversations as training data for language models.

Nothing else in deckspark depends on this subpackage. ``jobs`` runs each operator on the tables
in a data folder.
"""

import sys

from pyspark import cloudpickle

# Pickle the kernels by value so that executors don't need deckspark installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
