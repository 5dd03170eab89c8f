"""Prepare text corpora for language-model training: filtering, deduplication, scoring and tokenized output.

Unless documented otherwise, operators take a DataFrame with `doc_id` (integer) and `text` columns. They read only the
columns they specify, so extra columns never cause name collisions.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
