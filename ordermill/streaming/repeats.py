"""Streaming deduplication of redelivered records."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf


def deduplicate_by_key(stream: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key``, however late or often duplicates arrive. Rows with the same key must be identical.

    Spark shuffles a stream before deduplicating it, so a producer that keeps resending one row would
    cause skew on a single task. Each Arrow batch is therefore deduplicated before the shuffle, with
    only the key column sent to Python.
    """

    # Nested so that the UDF is pickled by value and executors need not import this package.
    @arrow_udf("boolean")
    def first_in_arrow_batch(keys: pa.Array) -> pa.Array:
        codes = keys.dictionary_encode(null_encoding="encode").indices.to_numpy()
        is_first = np.zeros(len(codes), bool)
        is_first[np.unique(codes, return_index=True)[1]] = True
        return pa.array(is_first)

    return stream.filter(first_in_arrow_batch.asNondeterministic()(key)).dropDuplicates(
        [key]
    )
