"""Prepare text corpora and embeddings for language-model training.

Each operator's docstring lists its required input columns. Extra columns never cause conflicts,
regardless of their names. Documents are always processed whole, so a task needs memory for a small
multiple of the longest one. Intermediate results are materialized as tables in the shared scratch
directory, so they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle these modules' functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
