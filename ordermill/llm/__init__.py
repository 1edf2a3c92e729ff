"""Prepare a text corpus for language model training: filter, deduplicate, decontaminate, pack and shard.

Every document operator takes a DataFrame with an integer ``doc_id`` and a string ``text``, and
applies the same input rules:

- Rows with a null ID are dropped. Rows that share an ID are deduplicated, keeping the maximum ``text`` value.
- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Additional columns may have any name and do not affect the result.
- Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's task code by value, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
