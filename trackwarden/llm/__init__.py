"""Text corpus preparation for language model training: filtering, deduplication, mixing and packing."""

import sys

from pyspark import cloudpickle

# These operators run Python on the executors. Pickling by value ships their code with each job, so executors only
# need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
