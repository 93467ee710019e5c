"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operation over tables of documents or web pages; ``jobs`` applies
them to stored tables.  Nothing else in the package imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Ship the code of these modules with the tasks, so that Python workers need not have
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
