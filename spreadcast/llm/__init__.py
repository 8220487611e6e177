"""Preparation of text corpora for language-model training, as Spark jobs.

The functions that run inside tasks are shipped with each job, so the executors
need no copy of this package, only numpy, pandas, pyarrow and the encoders.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
