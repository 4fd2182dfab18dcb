"""Ingest spreadsheet uploads into daily snapshots with Spark and report on changes over time."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few helpers that run in Python workers are serialized with their tasks
# and the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
