"""Preparing text and embeddings for training language models, as Spark jobs."""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers are sent with their code, so that executors
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
