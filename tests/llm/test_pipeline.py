"""Test that each pipeline stage removes only the documents or passages it targets."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length, lit, when

import corpus_pipeline
from ordermill.sources.storage import materialize
from tests.llm.corpus import (
    awkward,
    collect_by_doc_id,
    documents,
    replace_random_words,
    edge_case_texts,
    random_text,
)
from tests.support import collect_tuples

LEAK = random_text(100, 12)
PASSAGE = random_text(101, 55)


@pytest.fixture
def data_dir(tmp_path) -> str:
    pq.write_table(
        pa.table({"item_id": [1], "text": [LEAK]}), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_only_targeted_content(spark, data_dir):
    texts = {
        1: random_text(1, 200),
        2: random_text(2, 200),
        3: random_text(2, 200),
        4: replace_random_words(random_text(2, 200), 0, 2),
        5: f"{random_text(5, 200)}<{PASSAGE}>",
        6: f"[{PASSAGE}]{random_text(6, 200)}",
        7: PASSAGE,
        8: f"{random_text(8, 100)} {LEAK}",
        **edge_case_texts(),
    }
    dropped_ids_by_stage = {
        "language_id": {-(2**63), -7, -6, -2},
        "near_duplicates": {3, 4, -4},
        "repeated_passages": {7},
        "decontamination": {8},
    }
    extra_columns = {
        "lang": when(col("doc_id") > 1, "xx"),
        "n_chars": length("text").cast("long"),
    }
    docs = input_df = awkward(spark, texts).withColumns(extra_columns)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name)
        texts = {
            doc_id: text
            for doc_id, text in texts.items()
            if doc_id not in dropped_ids_by_stage[name]
        }
        if name == "repeated_passages":
            texts = {
                doc_id: text.replace(PASSAGE, "") for doc_id, text in texts.items()
            }
        assert docs.dtypes == input_df.dtypes
        assert collect_by_doc_id(docs, "text", "n_chars", "row") == {
            doc_id: (text, len(text), "other") for doc_id, text in texts.items()
        }
    packed_df = corpus_pipeline.pack_sequences(spark, docs, data_dir)
    assert {doc_id for (doc_id,) in collect_tuples(packed_df, "doc_id")} == set(texts)


def test_removes_repeated_fifty_word_passages_regardless_of_byte_length(
    spark, data_dir
):
    # The synthetic passages use short words so that each stays under 200 bytes.
    def build_passage(letters, num_words):
        return " ".join(
            [first + second for first in letters for second in letters][:num_words]
        )

    at_threshold = build_passage("abcdefgh", 50)
    below_threshold = build_passage("ijklmnop", 49)
    unique_passage = build_passage("qrstuvxy", 60)
    texts_with_repeats = {
        1: f"one {at_threshold} two",
        2: f"drei\n{at_threshold}\tfünf",
        3: at_threshold,
        4: f"begin {'z ' * 51}end",
    }
    # The last two documents would repeat a passage only if they were concatenated.
    unchanged_texts = {
        5: f"six {below_threshold} seven",
        6: f"eight {below_threshold} nine",
        7: None,
        8: unique_passage,
        9: unique_passage[:90],
        10: unique_passage[90:],
    }
    cleaned_df = corpus_pipeline.cut_repeated_passages(
        spark,
        documents(spark, (texts_with_repeats | unchanged_texts).items(), 1),
        data_dir,
    )
    assert (
        collect_by_doc_id(cleaned_df, "text")
        == {1: "one  two", 2: "drei\n\tfünf", 4: "begin  end"} | unchanged_texts
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_outputs_clean_edge_case_rows_exactly_once(spark, data_dir, name, stage):
    texts = {1: random_text(1, 50), 2: None, 3: "", 4: ""}
    docs = awkward(spark, texts).withColumn("lang", lit(None).cast("string"))
    assert collect_by_doc_id(stage(spark, docs, data_dir), "text") == texts


def test_pipeline_handles_empty_input(spark, data_dir):
    documents(spark, []).withColumn("lang", lit("xx")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
