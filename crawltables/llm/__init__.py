"""Jobs that turn crawled text into training data: deduplication, filtering, scoring, tokenizing."""

import sys

from pyspark import cloudpickle

# Ship this package's helpers with the functions that use them, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
