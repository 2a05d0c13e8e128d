"""Learning which machine-learning pipelines work on which labelled tables, on Spark."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with them: executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
