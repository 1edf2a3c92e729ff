"""Small synthetic text corpora for the tests."""

import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

# Names that collide with the operators' intermediate and output columns.
CLASHING_NAMES = (
    *(
        "row",
        "record",
        "count",
        "group",
        "bucket",
        "shard",
        "slot",
        "node",
        "component",
        "component_id",
    ),
    *(
        "start",
        "base",
        "piece",
        "offset",
        "ids",
        "label",
        "turn",
        "weight",
        "score",
        "chunk",
        "a.b",
        "_lookup_doc_id",
    ),
)


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text`` with unique tokens."""
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    partitions: int = 3,
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows], schema
    )
    return spark.createDataFrame(table).repartition(partitions)


def edge_case_texts() -> dict[int, str | None]:
    """Return null, empty, blank, short, case-variant, non-ASCII and very long texts, with IDs spanning int64."""
    return {
        -(2**63): None,
        -7: "",
        -6: " \t\n\v\f\r ",
        -5: "One",
        -4: "oNE",
        -3: "Ünï CÖDE 語 \U0001f600 é \x00 <|endoftext|> it's 12,5",
        -2: "?! ... 42",
        2**63 - 1: random_text(99, 60_000, 10**6),
    }


def awkward(spark: SparkSession, texts: Mapping[int, str | None]) -> DataFrame:
    """Build documents from ``texts``, adding duplicate IDs, nulls and extra columns that must not affect results."""
    doc_id, text = next((doc_id, text) for doc_id, text in texts.items() if text)
    noise = [
        (doc_id, text),
        (doc_id, None),
        (doc_id, text[:-1]),
        (None, text),
        (None, None),
    ]
    return documents(spark, [*texts.items(), *noise]).withColumns(
        {name: lit("other") for name in CLASHING_NAMES}
    )


def labels(
    spark: SparkSession, by_id: Mapping[int, object], label_type: str = "int"
) -> DataFrame:
    table = pa.table(
        {
            "doc_id": pa.array(by_id, pa.int64()),
            "label": pa.array(by_id.values()).cast(pa.string()),
        }
    )
    return spark.createDataFrame(table).withColumn(
        "label", col("label").cast(label_type)
    )


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Collect ``columns`` into a dict keyed by ``doc_id``, asserting that the IDs are unique.

    Values are tuples, or scalars if only one column is given.
    """
    rows = df.toArrow().to_pylist()
    result = {
        row["doc_id"]: (
            tuple(row[name] for name in columns) if columns[1:] else row[columns[0]]
        )
        for row in rows
    }
    assert len(result) == len(rows)
    return result


def read_column_by_key(data_dir: str, table_name: str, column: str) -> dict:
    """Read one column of a Parquet table into a dict keyed by the table's first column."""
    table = pq.read_table(Path(data_dir) / f"{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist(), strict=True))
