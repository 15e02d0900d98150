"""Operators that prepare text corpora for training language models.

Functions that run inside Spark tasks are sent along with the task, so the
executors need numpy and pyarrow but not this package.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
