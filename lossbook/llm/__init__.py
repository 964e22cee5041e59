"""Prepare text corpora for language-model training: filtering, deduplication, mixing and tokenisation.

Operators take documents as a DataFrame with an integer ``doc_id`` and a string ``text``. Additional columns may
have any name: an operator that returns its input rows passes them through, overwriting only its own output columns.
A *word* is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
