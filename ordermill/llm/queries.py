"""Queries that run each operator on its full input table in a data directory and return a compact, auditable result.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``), ``labels`` (``doc_id``, ``quality``, ``toxic``),
``benchmark`` (``item_id``, ``text``) and ``embeddings`` (``vec_id``, ``embedding``).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_size,
    col,
    crc32,
    lit,
    sha2,
    zip_with,
)

from ordermill.llm import katz
from ordermill.llm.decontamination import PositionalIndex
from ordermill.llm.documents import read_table
from ordermill.llm.jaccard import JaccardJoin
from ordermill.llm.language import LanguageIdentifier
from ordermill.llm.neighbours import ForestIndex
from ordermill.llm.packing import pack_documents
from ordermill.llm.quality import QualityClassifier
from ordermill.llm.repeats import find_repeated_passages, remove_repeats
from ordermill.llm.sharding import write_shards
from ordermill.llm.tasks import text_bytes
from ordermill.llm.toxicity import ToxicityClassifier
from ordermill.sources.storage import work_folder

_RECORD_OVERHEAD_BYTES = 16


def resolve_tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the path of the tokenizer used for packing, under ``tokenizer_dir`` or else ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return each piece's position and token id checksum."""
    docs = read_table(spark, data_dir, "documents")
    packed = pack_documents(
        docs,
        resolve_tokenizer_file(tokenizer_dir),
        capacity=2048,
        end_id=0,
        by_word=True,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into 40 shards with equal row counts and return a manifest of the written records."""
    output_dir = work_folder(spark, "shards") / "documents"
    written = write_shards(
        read_table(spark, data_dir, "documents"), output_dir.path, shards=40
    )
    content = text_bytes("record.text")
    return written.select(
        "record.doc_id",
        (F.length(content).cast("long") + _RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.9 on three-word shingles."""
    return JaccardJoin(
        read_table(spark, data_dir, "documents"), width=3, threshold=0.9
    ).components()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return each document's removal counts and a digest of the remainder.

    A 50-word passage is often under 400 bytes and so is not removed. ``n_passage_bytes`` counts the bytes in
    repeated 50-word passages, removed or not, and ``has_repeated_passage`` flags documents that contain any.
    """
    docs = read_table(spark, data_dir, "documents")
    dedup_stats = remove_repeats(docs, length=400).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - F.length("kept")).alias("n_removed"),
        array_size("starts").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
    span_lengths = zip_with("starts", "ends", lambda start, end: end - start)
    passage_bytes = aggregate(
        span_lengths, lit(0).cast("long"), lambda acc, length: acc + length
    )
    passages = find_repeated_passages(docs, words=50).select(
        "doc_id", passage_bytes.alias("n_passage_bytes")
    )
    report = dedup_stats.join(passages, "doc_id", "left").fillna({"n_passage_bytes": 0})
    return report.withColumn("has_repeated_passage", col("n_passage_bytes") > 0)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model trained on 75% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    labels = docs.filter(~held_out).select("doc_id", col("lang").alias("label"))
    predictions = LanguageIdentifier.fit(docs, labels).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for each vector whose id is a multiple of 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return ForestIndex.build(vectors, k=20).search(
        vectors.filter(col("vec_id") % 20 == 0)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic with a classifier trained on 80% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", col("toxic").alias("label"))
    )
    scored = ToxicityClassifier.fit(docs, labels).score(docs)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", _predicted_label(0.5)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality with a classifier trained on 75% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", col("quality").alias("label"))
    )
    scored = QualityClassifier.fit(docs, labels).score(docs)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        _predicted_label(0.7),
        "weakest_term",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log10 probability of each document under a trigram model trained on 6/7 of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    train_docs = katz.encode(docs.filter(~held_out))
    held_out_docs = katz.encode(docs.filter(held_out))
    model = katz.KatzModel.fit(train_docs, order=3, min_count=1)
    train_tokens = lit(model.smoothing.tokens).cast("long").alias("train_tokens")
    return model.score(train_docs.unionByName(held_out_docs)).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, with a count and digest of the matching items."""
    index = PositionalIndex.build(read_table(spark, data_dir, "documents"))
    return index.contamination(
        read_table(spark, data_dir, "benchmark"), window=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        array_size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold


def _predicted_label(threshold: float) -> Column:
    return (col("score") >= threshold).cast("int").alias("predicted")
