"""Schema evolution: read an output root as one table when columns were added, dropped or widened between runs."""

import logging
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from ordermill.session import map_concurrently
from ordermill.snapshots.root import (
    UNPARTITIONABLE_STATUS_FIELD,
    SnapshotRoot,
    partition_folders,
)
from ordermill.sources.storage import empty_dataframe

# Decimal precision of each integer type, and the number of digits each floating-point type represents exactly.
_INTEGER_DIGITS = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}
_FLOATING_DIGITS = {FloatType(): 7, DoubleType(): 15}
_MAX_DECIMAL_DIGITS = 38

log = logging.getLogger(__name__)


class IncompatibleSchemasError(ValueError):
    """A column has no lossless common type across runs."""


class ColumnChange(NamedTuple):
    """A column's type in the previous run and in ``run``. The type is None where the column is missing."""

    run: str
    column_name: str
    old_type: str | None
    new_type: str | None

    @property
    def kind(self) -> str:
        """The type of change: 'added', 'dropped' or 'retyped'."""
        return (
            "added"
            if self.old_type is None
            else "dropped" if self.new_type is None else "retyped"
        )


def run_schemas(root: SnapshotRoot) -> dict[str, StructType]:
    """Return the schema of each run with files, oldest first. A run is a single write, so one file footer is enough."""
    folders = {
        run: root.folder / name
        for run, name in sorted(partition_folders(root.folder, "run").items())
    }
    runs_with_files = [
        run
        for run, folder in folders.items()
        if folder.holds("order_status=*/*.parquet")
    ]

    def read_schema(run: str) -> StructType:
        file_schema = (
            root.folder.spark.read.parquet(folders[run].path)
            .drop(UNPARTITIONABLE_STATUS_FIELD.name, "order_status")
            .schema
        )
        return StructType([*file_schema, StructField("order_status", StringType())])

    return dict(
        zip(
            runs_with_files,
            map_concurrently(root.folder.spark, read_schema, runs_with_files),
            strict=True,
        )
    )


def schema_changes(schemas: Mapping[str, StructType]) -> Iterator[ColumnChange]:
    """Yield the columns that were added, dropped or retyped between consecutive runs."""
    types_by_run = {
        run: {field.name: field.dataType.simpleString() for field in schemas[run]}
        for run in sorted(schemas)
    }
    for (_, old), (run, new) in pairwise(types_by_run.items()):
        changed = (name for name in old | new if old.get(name) != new.get(name))
        yield from (
            ColumnChange(run, name, old.get(name), new.get(name)) for name in changed
        )


def merge_schemas(
    schemas: Mapping[str, StructType], expected: StructType
) -> StructType:
    """Merge the run schemas, with the ``expected`` columns first and each column in its narrowest lossless type."""
    merged_types = {field.name: field.dataType for field in expected}
    for run in sorted(schemas):
        for field in schemas[run]:
            current_type = merged_types.get(field.name, field.dataType)
            if (common_type := _find_common_type(current_type, field.dataType)) is None:
                raise IncompatibleSchemasError(
                    f"Run {run} stores {field.name} as {field.dataType.simpleString()}, "
                    f"which cannot be united with {current_type.simpleString()} without loss"
                )
            merged_types[field.name] = common_type
    return StructType(
        [StructField(name, data_type) for name, data_type in merged_types.items()]
    )


def read_with_merged_schema(root: SnapshotRoot) -> DataFrame:
    """Read all runs as one table with ``run``, the columns from :func:`merge_schemas`, and ``absent_columns``.

    Columns missing from a row's run are null and listed in ``absent_columns``. Schema changes between runs are
    logged. Runs with the same schema share a scan, so the plan grows with the number of schemas rather than runs.
    """
    schemas = run_schemas(root)
    for change in schema_changes(schemas):
        log.info(
            "Run %s %s %s (%s to %s)",
            change.run,
            change.kind,
            change.column_name,
            *change[2:],
        )
    merged_schema = merge_schemas(schemas, root.schema)
    runs_by_schema = defaultdict(list)
    for run, schema in schemas.items():
        runs_by_schema[schema].append(run)

    def align_schema(df: DataFrame) -> DataFrame:
        absent = [name for name in merged_schema.names if name not in df.columns]
        values = (
            (lit(None) if field.name in absent else _quoted_column(field.name)).cast(
                field.dataType
            )
            for field in merged_schema
        )
        columns = (
            value.alias(name)
            for value, name in zip(values, merged_schema.names, strict=True)
        )
        return df.select(
            "run", *columns, lit(absent).cast("array<string>").alias("absent_columns")
        )

    aligned_dfs = [
        align_schema(
            SnapshotRoot(root.folder, schema).read().filter(col("run").isin(runs))
        )
        for schema, runs in runs_by_schema.items()
    ]
    empty_df = align_schema(
        empty_dataframe(root.folder.spark, StructType().add("run", "string"))
    )
    return reduce(DataFrame.union, aligned_dfs, empty_df)


def _quoted_column(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")


def _find_common_type(left: DataType, right: DataType) -> DataType | None:
    """Return the narrowest type that both types widen to without loss, or None if there is none."""
    types = {left, right}
    if len(types) == 1:
        return left
    if isinstance(left, ArrayType) and isinstance(right, ArrayType):
        element_type = _find_common_type(left.elementType, right.elementType)
        return element_type and ArrayType(element_type)
    for family in (_INTEGER_DIGITS, _FLOATING_DIGITS):
        if types <= family.keys():
            return max(types, key=family.get)
    promoted_types = [
        DecimalType(_INTEGER_DIGITS[dtype]) if dtype in _INTEGER_DIGITS else dtype
        for dtype in types
    ]
    if all(isinstance(dtype, DecimalType) for dtype in promoted_types):
        scale = max(dtype.scale for dtype in promoted_types)
        precision = scale + max(
            dtype.precision - dtype.scale for dtype in promoted_types
        )
        return (
            DecimalType(precision, scale) if precision <= _MAX_DECIMAL_DIGITS else None
        )
    digits = _INTEGER_DIGITS | _FLOATING_DIGITS
    if types <= digits.keys():
        return next(
            (
                dtype
                for dtype, exact_digits in _FLOATING_DIGITS.items()
                if exact_digits >= max(map(digits.get, types))
            ),
            None,
        )
    return None
