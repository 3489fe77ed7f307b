"""Operators that prepare text corpora for training language models.

Each module holds one operator, with its general interface first and the job
over the corpus tables last.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the job, so workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
