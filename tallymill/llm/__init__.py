"""Operators that turn a raw corpus into training data: filters, deduplication, mixing, packing.

Each operator reads only the specified columns, so other columns may have any name.
Texts are never truncated, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that this package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
