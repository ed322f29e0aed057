"""Programme and grant reporting on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the helpers that run in Python workers by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
