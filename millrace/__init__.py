"""Exactly-once ingestion of JSON message logs into tables, plus audit and repair jobs."""

import sys

from pyspark import cloudpickle

# Pickle the few Python functions that run in tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
