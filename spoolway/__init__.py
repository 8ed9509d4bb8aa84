"""Spoolway moves data between file storage and Spark tables.

It discovers new files, reads them as lines, blocks or records, writes ordered row streams to named rolling
files, and copies files between stores, in batch and with Structured Streaming.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
