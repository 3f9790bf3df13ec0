"""Operators that prepare a text corpus for training language models.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise, they
read no other columns, so extra columns may have any name. Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
