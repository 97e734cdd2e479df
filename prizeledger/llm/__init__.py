"""Operators that turn crawled pages and documents into training data for language models.

Nothing else in the library depends on this subpackage. See ``README.md`` in this directory for details.
"""

from pyspark import cloudpickle

import prizeledger

# Pickle the package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(prizeledger)
