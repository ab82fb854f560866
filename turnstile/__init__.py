"""Turnstile: membership, pass, attendance and class data jobs for gyms, on PySpark."""

import sys

from pyspark import cloudpickle

# Pickle the few helpers used in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
