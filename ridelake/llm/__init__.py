"""Preparing text corpora for language-model training: deduplication, language
identification, URL rules, archives, mixing, packing and vector search."""

import sys

from pyspark import cloudpickle

# Ship this package's functions with each task, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
