"""Preparation of training text: duplicates, leaks, secrets, licences, quality, tokens.

Every operator takes and returns Spark DataFrames with the columns of a
document table: ``doc_id``, ``text`` and, where sites matter, ``source``.
Operators read only the columns they need, so other columns may have any name.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

# Worker-side functions of this package travel with each task, so executors
# need Spark's Python environment but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
