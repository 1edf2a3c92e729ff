"""Schema evolution: snapshot runs with different schemas can be read as a single table."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from ordermill.snapshots.evolution import (
    IncompatibleSchemasError,
    read_with_merged_schema,
    run_schemas,
    schema_changes,
    merge_schemas,
)
from ordermill.snapshots.root import SnapshotRoot
from tests.support import make_dataframe, order, collect_tuples


def test_unions_runs_by_name_and_reports_schema_changes(spark, folder, log):
    root = SnapshotRoot(folder)
    orders = make_dataframe(spark, [order(1, promo_codes=[])])
    widened_df = orders.withColumn("order_amount", lit("1.2345").cast("decimal(18,4)"))
    root.write_run(
        widened_df.withColumn("channel", lit("app")).drop("customer_rating"), "003"
    )
    root.write_run(orders.drop("promo_codes"), "001")
    root.write_run(orders.select(*reversed(orders.columns)), "002")
    root.write_run(orders.limit(0), "004")

    merged_df = read_with_merged_schema(root).orderBy("run")
    assert collect_tuples(
        merged_df,
        "run",
        "order_amount",
        "customer_rating",
        "promo_codes",
        "channel",
        "absent_columns",
    ) == [
        ("001", 10, 4, None, None, ["promo_codes", "channel"]),
        ("002", 10, 4, [], None, ["channel"]),
        ("003", Decimal("1.2345"), None, [], "app", ["customer_rating"]),
    ]
    assert sorted(
        (change.run, change.kind, change.column_name)
        for change in schema_changes(run_schemas(root))
    ) == [
        ("002", "added", "promo_codes"),
        ("003", "added", "channel"),
        ("003", "dropped", "customer_rating"),
        ("003", "retyped", "order_amount"),
    ]
    assert (
        "Run 003 retyped order_amount (decimal(12,2) to decimal(18,4))" in log.messages
    )


def merge_types(*types):
    schemas = {
        f"r{i}": StructType.fromDDL(f"x {type_name}")
        for i, type_name in enumerate(types)
    }
    return merge_schemas(schemas, StructType())["x"].dataType.simpleString()


@pytest.mark.parametrize(
    ("one", "other", "both"),
    [
        ("smallint", "bigint", "bigint"),
        ("decimal(12,2)", "decimal(6,4)", "decimal(14,4)"),
        ("int", "decimal(4,2)", "decimal(12,2)"),
        ("int", "float", "double"),
        ("array<float>", "array<double>", "array<double>"),
    ],
)
def test_type_widening_is_lossless(spark, one, other, both):
    assert merge_types(one, other) == merge_types(other, one) == both


@pytest.mark.parametrize(
    "types",
    [
        ("bigint", "double"),
        ("string", "int"),
        ("decimal(38,0)", "decimal(2,1)"),
        ("date", "timestamp"),
    ],
)
def test_lossy_schema_merge_raises_error_with_run_and_column(spark, types):
    with pytest.raises(IncompatibleSchemasError, match="Run r1 stores x as"):
        merge_types(*types)
