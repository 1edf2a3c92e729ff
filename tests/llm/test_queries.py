"""Test the queries on the supplied tables against SQL, held-out labels, or Python reference implementations."""

import hashlib
import zlib

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from ordermill.llm import queries
from ordermill.registry import expected_sql
from tests.llm.corpus import (
    collect_by_doc_id,
    read_column_by_key,
    documents,
    random_text,
)
from tests.llm.test_repeats import brute_force
from tests.support import assert_same_rows, records, collect_tuples


@pytest.fixture(scope="module")
def data_dir(data_dirs) -> str:
    return data_dirs["sf0.01"]


def fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize(
    "query", [queries.similar_documents, queries.benchmark_contamination]
)
def test_query_matches_reference_sql(spark, data_dir, query):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        assert_same_rows(
            query(spark, data_dir), conn.sql(expected_sql(query)).to_arrow_table()
        )


@pytest.mark.parametrize(
    ("query", "table", "label", "prediction", "held_out", "least"),
    [
        (queries.document_languages, "documents", "lang", "lang_pred", (2, 4), 0.99),
        (queries.toxicity_scores, "labels", "toxic", "predicted", (0, 5), 0.9),
        (queries.quality_scores, "labels", "quality", "predicted", (2, 4), 0.97),
    ],
)
def test_held_out_recall_meets_threshold_for_every_class(
    spark, data_dirs, query, table, label, prediction, held_out, least
):
    predictions = collect_by_doc_id(
        query(spark, data_dirs["sf0.1"]), "held_out", prediction
    )
    assert {doc_id: row[0] for doc_id, row in predictions.items()} == {
        doc_id: fold(doc_id, held_out[1]) == held_out[0]
        for doc_id in read_column_by_key(data_dirs["sf0.1"], "documents", "lang")
    }
    true_labels = {
        doc_id: value
        for doc_id, value in read_column_by_key(
            data_dirs["sf0.1"], table, label
        ).items()
        if predictions[doc_id][0]
    }
    for target_class in set(true_labels.values()):
        assert (
            np.mean(
                [
                    predictions[doc_id][1] == target_class
                    for doc_id, value in true_labels.items()
                    if value == target_class
                ]
            )
            >= least
        )


def test_packed_sequences(spark, data_dir):
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_file())
    expected = []
    for doc_id, text in read_column_by_key(data_dir, "documents", "text").items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(ids), 2048):
            expected.append(
                (
                    doc_id,
                    start // 2048,
                    start,
                    len(ids[start:][:2048]),
                    zlib.crc32(ids[start:][:2048]),
                )
            )
    rows = collect_tuples(queries.packed_sequences(spark, data_dir))
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert len({row[5] for row in rows}) <= 1.005 * sum(row[3] for row in rows) / 2048


def test_shuffled_shards(spark, data_dir):
    texts = read_column_by_key(data_dir, "documents", "text")
    result_df = queries.shuffled_shards(spark, data_dir)
    assert collect_by_doc_id(result_df, "size", "text_crc32", "law", "grown_shard") == {
        doc_id: (len(text.encode()) + 16, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in texts.items()
    }
    assert {shard for (shard,) in collect_tuples(result_df, "shard")} == set(range(40))


def test_repeated_passages(spark, data_dirs):
    expected = brute_force(
        read_column_by_key(data_dirs["sf0.001"], "documents", "text"), 400
    )
    result_df = queries.repeated_passages(spark, data_dirs["sf0.001"])
    assert collect_by_doc_id(
        result_df, "n_bytes", "n_removed", "n_spans", "kept_sha256"
    ) == {
        doc_id: (
            size,
            size - len(retained_bytes),
            len(span_starts),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (size, span_starts, _, retained_bytes) in expected.items()
    }


def test_reports_repeated_passages_below_removal_threshold(spark, tmp_path):
    # The passages are synthetic. Only the last reaches the 400-byte removal threshold.
    ignored = random_text(1, 49)
    reported = random_text(2, 50)
    removed = random_text(3, 100)
    texts = dict(
        enumerate(
            [
                ignored,
                f"a {ignored} b",
                reported,
                f"c {reported} d",
                removed,
                f"e {removed} f",
                random_text(4, 100),
                None,
            ]
        )
    )
    documents(spark, texts.items()).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.repeated_passages(spark, str(tmp_path))
    assert collect_by_doc_id(
        result_df, "n_removed", "n_passage_bytes", "has_repeated_passage"
    ) == {
        **dict.fromkeys((0, 1, 6, 7), (0, 0, False)),
        **dict.fromkeys((2, 3), (0, len(reported), True)),
        **dict.fromkeys((4, 5), (len(removed), len(removed), True)),
    }


def test_nearest_neighbours(spark, data_dirs):
    embeddings = read_column_by_key(data_dirs["sf0.1"], "embeddings", "embedding")
    ids = np.array(list(embeddings))
    matrix = np.array(list(embeddings.values()))
    expected = set()
    for row in np.flatnonzero(ids % 20 == 0):
        nearest = np.argsort(-(matrix @ matrix[row]))
        expected |= {
            (ids[row], neighbour_id)
            for neighbour_id in ids[nearest[nearest != row][:20]]
        }
    actual = collect_tuples(
        queries.nearest_neighbours(spark, data_dirs["sf0.1"]), "query_id", "vec_id"
    )
    assert len(actual) == len(expected)
    assert len(expected.intersection(actual)) >= 0.9 * len(expected)


def test_language_model_outperforms_baseline_on_held_out_text(spark, data_dir):
    rows = records(queries.language_model_scores(spark, data_dir))
    held_out = [row for row in rows if row["held_out"]]
    assert all(row["held_out"] == (fold(row["doc_id"], 7) == 2) for row in rows)
    assert {row["train_tokens"] for row in rows} == {
        sum(row["n_known"] for row in rows if not row["held_out"])
    }
    assert (
        0
        > sum(row["score"] for row in held_out)
        > sum(row["base_score"] for row in held_out)
    )
