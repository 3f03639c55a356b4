"""Preparation of text corpora for language-model training: deduplication, filtering, extraction, scoring, packing."""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their code, so the package needs no installation there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
