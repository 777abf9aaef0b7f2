"""Preparing text corpora for language-model training: filtering, deduplication, decontamination and packing."""

import sys

from pyspark import cloudpickle

# Serialize task code by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
