"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve the input schema.
Null and duplicate ids, null texts and empty tables are handled as described in
:mod:`ordermill.llm`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordermill.llm.decontamination import PositionalIndex
from ordermill.llm.documents import deduplicate_documents, read_table, without
from ordermill.llm.jaccard import JaccardJoin
from ordermill.llm.language import LanguageIdentifier
from ordermill.llm.packing import pack_documents
from ordermill.llm.queries import resolve_tokenizer_file
from ordermill.llm.repeats import deduplicate_passages
from ordermill.llm.tasks import materialize_and_cleanup, materialize_bulk

# A repeated passage is removed if it reaches either threshold. Stock phrases and licence lines fall below both.
REPEATED_PASSAGE_BYTES = 200
REPEATED_PASSAGE_WORDS = 50


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or an ambiguous language, unless there are no ``lang`` labels to train on."""
    documents = deduplicate_documents(docs)
    identifier = LanguageIdentifier.fit(
        documents, documents.select("doc_id", col("lang").alias("label"))
    )
    return (
        without(documents, identifier.predict(documents).filter("ambiguous"))
        if identifier.languages
        else documents
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of exact and near duplicates. Documents with no words never match."""
    clusters = JaccardJoin(docs, width=5, threshold=0.8).components()
    return without(
        deduplicate_documents(docs), clusters.filter("doc_id <> component_id")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of long repeated passages and drop documents that become empty as a result."""
    return deduplicate_passages(docs, REPEATED_PASSAGE_BYTES, REPEATED_PASSAGE_WORDS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    matches = materialize_and_cleanup(
        spark, lambda: PositionalIndex.build(docs).search(benchmark, window=10), "leaks"
    )
    return without(deduplicate_documents(docs), matches.select("doc_id").distinct())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk documents, assigning each chunk a position in a sequence of at most 2,048 tokens."""
    return pack_documents(
        docs, resolve_tokenizer_file(), capacity=2048, end_id=0, by_word=True
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_bulk(stage(spark, docs, sf_dir), name)
    return docs
