"""Helpers for views and tables in the Spark catalog."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, struct
from pyspark.sql.types import StructType

from ordermill.sources.storage import PARQUET_OPTIONS, Folder

ORDERS_VIEW = "orders"


def register_temp_view(rows: DataFrame, view: str = ORDERS_VIEW) -> DataFrame:
    """Register ``rows`` as a session-scoped temporary view and return the view."""
    rows.createOrReplaceTempView(view)
    return rows.sparkSession.table(view)


def run_sql(
    rows: DataFrame,
    statement: str,
    view: str = ORDERS_VIEW,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register ``rows`` as ``view`` and run a SQL statement, binding ``parameters`` to its ``:name`` markers."""
    register_temp_view(rows, view)
    return rows.sparkSession.sql(statement, args=dict(parameters or {}))


def describe(rows: DataFrame) -> DataFrame:
    """Return the position, name, data type and comment of each column."""
    columns = [
        struct(
            lit(position).alias("position"),
            lit(field.name).alias("col_name"),
            lit(field.dataType.simpleString()).alias("data_type"),
            lit(field.metadata.get("comment")).cast("string").alias("comment"),
        )
        for position, field in enumerate(rows.schema, start=1)
    ]
    return rows.sparkSession.tvf.inline(array(*columns))


def check_replaceable(spark: SparkSession, name: str) -> None:
    """Raise ValueError if ``name`` is not of the form ``namespace.table`` or refers to a non-external table.

    Managed tables are rejected because dropping one would delete its data files.
    """
    if not name.rpartition(".")[0]:
        raise ValueError(f"Expected a name of the form namespace.table, got {name!r}")
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType != "EXTERNAL"
    ):
        raise ValueError(
            f"{name} is not an external table; drop it yourself or choose another name"
        )


def register_table(
    namespace_folder: Folder, name: str, path: str, schema: StructType, comment: str
) -> None:
    """Create or replace the external Parquet table ``name`` (``namespace.table``) at ``path``."""
    spark = namespace_folder.spark
    check_replaceable(spark, name)
    spark.sql(
        "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:namespace) LOCATION :location",
        args={"namespace": name.rpartition(".")[0], "location": namespace_folder.path},
    )
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", args={"name": name})
    spark.catalog.createTable(name, path, "parquet", schema, comment, **PARQUET_OPTIONS)
