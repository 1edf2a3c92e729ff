"""A two-pass external shuffle into shards with equal row counts, using only built-in Spark functions.

The first pass assigns records to small buckets by a seeded hash. The second applies a Fisher-Yates shuffle
to each bucket and writes it. Concatenating the buckets gives a uniformly random permutation of
all records (Rao 1961, Sandelius 1962), and the shards are equal-sized ranges of that permutation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    array_sort,
    call_function,
    col,
    collect_list,
    concat,
    count,
    get,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from ordermill.llm.documents import deduplicate_documents
from ordermill.llm.tasks import compute_group_count
from ordermill.operators.ordered import with_preceding_aggregate
from ordermill.sources.storage import materialize

# Spark arrays are immutable, so every swap copies the bucket's row indices. Small buckets keep that cheap.
BUCKET_ROWS = 512
BUCKET_BYTES = 2 * 2**20


def write_shards(docs: DataFrame, path: str, shards: int, seed: int = 0) -> DataFrame:
    """Write :func:`shuffle_into_shards` output to the new directory ``path`` as ``shard=<n>/`` and read it back."""
    sharded_df = shuffle_into_shards(docs, shards, seed)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return (
        docs.sparkSession.read.schema(sharded_df.schema)
        .parquet(path)
        .select(*sharded_df.columns)
    )


def shuffle_into_shards(
    docs: DataFrame,
    shards: int,
    seed: int = 0,
    bucket_rows: int = BUCKET_ROWS,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Assign each document a ``shard`` and a consecutive ``slot`` in it, with all columns in a ``record`` struct.

    Shard row counts differ by at most one. The order is deterministic for a given seed, regardless of input
    partitioning. Only IDs are hashed, so duplicate, null and empty texts are distributed like any others. IDs and
    other columns follow the input rules in :mod:`ordermill.llm`.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    documents = deduplicate_documents(docs)
    num_rows, total_bytes = documents.agg(
        count("*"), F.sum(octet_length("text"))
    ).first()
    num_buckets = max(
        compute_group_count(num_rows, bucket_rows),
        compute_group_count(total_bytes, bucket_bytes),
    )
    bucket = pmod(xxhash64(lit(seed), "doc_id"), lit(num_buckets))
    bucketed_df = documents.select(bucket.alias("bucket"), struct("*").alias("record"))

    # Add a row to each bucket holding the number of preceding records, to avoid a join.
    bucket_sizes = materialize(bucketed_df.groupBy("bucket").count(), "bucket-sizes")
    bucket_offsets = with_preceding_aggregate(
        bucket_sizes, "before", F.sum, col("count"), ["bucket"]
    ).drop("count")
    grouped_df = (
        bucketed_df.unionByName(bucket_offsets, allowMissingColumns=True)
        # Keep adjacent buckets in the same partition so that each task writes to few shards.
        .repartitionByRange("bucket")
        .groupBy("bucket")
        .agg(
            array_sort(collect_list("record"), _compare_by_id).alias("records"),
            F.max("before").alias("before"),
        )
    )
    permutation = _fisher_yates(
        array_size("records"), xxhash64(lit(seed), "bucket", lit("swaps"))
    )
    shuffled_records = transform(permutation, lambda index: get("records", index))
    exploded_df = grouped_df.select(
        "before", posexplode(shuffled_records).alias("place", "record")
    )

    position = zeroifnull("before") + col("place")
    total = max(num_rows, 1)
    shard = _integer_divide(position * shards, total)
    slot = position - _integer_divide(shard * total + (shards - 1), shards)
    return exploded_df.select(
        shard.cast("int").alias("shard"), slot.alias("slot"), "record"
    )


def _fisher_yates(size: Column, seed: Column) -> Column:
    """Return a random permutation of 0 to ``size - 1`` using the inside-out Fisher-Yates shuffle."""

    def insert_and_swap(acc: Column, index: Column) -> Column:
        position = pmod(xxhash64(seed, index), index + 1).cast("int")
        prefix = F.slice(acc, 1, position)
        displaced = F.slice(acc, position + 1, 1)
        return concat(
            prefix, array(index), F.slice(acc, position + 2, index), displaced
        )

    return aggregate(
        sequence(lit(0), size - 1), array().cast("array<int>"), insert_and_swap
    )


def _compare_by_id(left: Column, right: Column) -> Column:
    return (
        when(left["doc_id"] < right["doc_id"], -1)
        .when(left["doc_id"] > right["doc_id"], 1)
        .otherwise(0)
    )


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor).cast("long"))
