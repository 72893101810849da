"""Text operators for preparing large training corpora.

Each module holds one operator that takes and returns DataFrames; ``queries`` applies
them to the stored ``documents`` table.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with the job, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
