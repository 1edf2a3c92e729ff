"""Column-level data profiling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    get,
    inline,
    isnull,
    lit,
    struct,
    to_json,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    DoubleType,
    FloatType,
    StringType,
    StructField,
    TimestampType,
)


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's null count, empty string or array count, exact distinct count and maximum length.

    The table is scanned once and unpivoted into narrow (column, value) rows. This is much cheaper than
    one distinct count per column, where Spark would duplicate every full-width row for each count.
    """
    cells = df.select(
        inline(
            array(
                *(_encode_cell(index, field) for index, field in enumerate(df.schema))
            )
        )
    )
    value_counts = cells.groupBy("number", "value", "length").count()
    # Ensure every column appears in the result, even when the table is empty.
    column_indexes = df.sparkSession.range(len(df.columns), numPartitions=1).select(
        col("id").cast("int").alias("number")
    )
    profile = (
        value_counts.unionByName(column_indexes, allowMissingColumns=True)
        .groupBy("number")
        .agg(
            _count_cells_where(isnull("value")).alias("null_count"),
            _count_cells_where(col("length") == 0).alias("empty_count"),
            count("value").alias("distinct_count"),
            F.max("length").alias("max_length"),
        )
    )
    return profile.select(
        get(lit(df.columns), "number").alias("column_name"), *profile.columns[1:]
    )


def _count_cells_where(condition: Column) -> Column:
    return zeroifnull(F.sum(when(condition, col("count"))))


def _encode_cell(index: int, field: StructField) -> Column:
    """Build a struct of the column index, the value as an equality-preserving string, and its length if any."""
    value, length = col(field.name), lit(None)
    match field.dataType:
        case StringType():
            length = F.length(value)
        case ArrayType():
            value, length = to_json(value), array_size(value)
        case TimestampType():
            value = unix_micros(value)
        case FloatType() | DoubleType():
            # Adding zero normalizes -0.0 to 0.0.
            value = value + lit(0).cast(field.dataType)
        case data_type if not isinstance(data_type, AtomicType):
            value = to_json(value)
    return struct(
        lit(index).alias("number"),
        value.cast("string").alias("value"),
        length.cast("int").alias("length"),
    )
