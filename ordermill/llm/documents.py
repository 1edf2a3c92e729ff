"""Read, deduplicate and filter document tables while preserving any additional columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct, to_json

from ordermill.operators.skew import Lookup


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicate_documents(df: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``, keeping the row whose text sorts last.

    Only the ids and the rows with duplicate ids are shuffled.
    """
    valid_df = df.filter(col("doc_id").isNotNull())
    duplicate_ids_df = (
        valid_df.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids_df.count() == 0:
        return valid_df
    duplicate_lookup = Lookup(duplicate_ids_df, ["doc_id"])
    wrapped_df = _wrap_in_struct(valid_df)
    max_row = max_by("row", struct("row.text", to_json("row"))).alias("row")
    deduplicated_df = (
        duplicate_lookup.join(wrapped_df, "left_semi").groupBy("doc_id").agg(max_row)
    )
    return (
        duplicate_lookup.join(wrapped_df, "left_anti")
        .unionByName(deduplicated_df)
        .select("row.*")
    )


def select_document_texts(df: DataFrame) -> DataFrame:
    """Select ``doc_id`` as long and ``text`` as string, deduplicated by ``doc_id``."""
    return deduplicate_documents(
        df.select(col("doc_id").cast("long"), col("text").cast("string"))
    )


def without(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded_df`` (an anti join)."""
    return (
        Lookup(excluded_df.select("doc_id"), ["doc_id"])
        .join(_wrap_in_struct(docs_df), "left_anti")
        .select("row.*")
    )


def _wrap_in_struct(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the full row as a struct, avoiding name collisions with intermediate columns."""
    return docs_df.select("doc_id", struct("*").alias("row"))
