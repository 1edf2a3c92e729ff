"""Test that the positional index finds the same phrases as a brute-force sliding-window scan."""

import re

import pytest

from ordermill.llm.decontamination import PositionalIndex
from tests.llm.corpus import (
    awkward,
    collect_by_doc_id,
    documents,
    edge_case_texts,
    random_text,
)
from tests.support import collect_tuples

ITEM_SCHEMA = "item_id long, text string"


def tokenize_text(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force(texts, items, window):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize_text(text) if item_id is not None else []
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + window]), set()
            ).add(str(item_id))
    expected = {}
    for doc_id, text in texts.items():
        words = tokenize_text(text)
        matched_positions = set()
        matched_item_ids = set()
        for width in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - width + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + width])
                ):
                    matched_positions |= set(range(start, start + width))
                    matched_item_ids |= item_ids
        expected[doc_id] = (
            len(words),
            len(matched_positions),
            sorted(matched_item_ids),
        )
    return expected


@pytest.mark.parametrize(
    ("window", "segment_bytes", "block_bytes"), [(10, 2**20, 2**20), (4, 300, 150)]
)
def test_contamination_matches_brute_force(spark, window, segment_bytes, block_bytes):
    leaked_text = random_text(1, 25)
    texts = {seed: random_text(seed, 40, vocabulary=3) for seed in range(10, 50)}
    texts |= {
        1: f"Intro: {leaked_text.upper().replace(' ', ', ')}!",
        2: leaked_text[:70],
        3: leaked_text[70:],
        4: "w1 " * 500,
    }
    texts |= edge_case_texts()
    items = [
        (9, leaked_text),
        (10, leaked_text),
        (10, "one"),
        (11, "w1_w1"),
        (12, random_text(2, 30, 3)),
        (13, "語"),
        (13, "語"),
    ]
    items += [(14, None), (15, "..."), (None, "w0"), (16, "words that no document has")]
    index = PositionalIndex.build(awkward(spark, texts), segment_bytes=segment_bytes)
    benchmark_df = spark.createDataFrame(items, ITEM_SCHEMA)
    contamination_df = index.contamination(benchmark_df, window)
    assert collect_by_doc_id(
        contamination_df, "n_words", "n_hit", "item_ids"
    ) == brute_force(texts, items, window)
    blockwise_matches_df = index.search(benchmark_df, window, block_bytes=block_bytes)
    assert sorted(collect_tuples(blockwise_matches_df)) == sorted(
        collect_tuples(index.search(benchmark_df, window))
    )


def test_slop_allows_inserted_words_but_not_cross_document_matches(spark, folder):
    texts = {
        1: "x a b c d",
        2: "a b x c d y",
        3: "a b x x c d",
        4: "x a b",
        5: "c d x",
        6: "a b c d a b c d x a b c d",
    }
    PositionalIndex.build(
        documents(spark, texts.items(), partitions=1), folder / "index"
    )
    index = PositionalIndex(spark.read.parquet((folder / "index").path))
    benchmark_df = spark.createDataFrame([(0, "a b c d")], ITEM_SCHEMA)

    def find_spans(slop):
        return sorted(
            collect_tuples(
                index.search(benchmark_df, slop=slop), "doc_id", "start", "end"
            )
        )

    assert find_spans(0) == [(1, 1, 5), (6, 0, 8), (6, 9, 13)]
    assert find_spans(1) == [(1, 1, 5), (2, 0, 5), (6, 0, 8), (6, 9, 13)]


def test_empty_tables_produce_no_matches(spark):
    benchmark_df, empty_benchmark_df = (
        spark.createDataFrame(rows, ITEM_SCHEMA) for rows in ([(0, "a")], [])
    )
    assert (
        PositionalIndex.build(documents(spark, []))
        .contamination(benchmark_df)
        .isEmpty()
    )
    index = PositionalIndex.build(documents(spark, [(1, "a"), (2, None)]))
    assert collect_by_doc_id(index.contamination(empty_benchmark_df), "n_hit") == {
        1: 0,
        2: 0,
    }
