"""Test that sequence packing preserves every token, respects capacity, and improves on best-fit decreasing."""

import os
import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ordermill.llm.bins import best_fit_decreasing, improve_packing
from ordermill.llm.packing import assemble_sequences, pack_documents, place_pieces
from ordermill.llm.queries import resolve_tokenizer_file
from tests.llm.corpus import awkward, documents, edge_case_texts
from tests.support import records, collect_tuples


def bin_totals(bins, lengths):
    return [sum(lengths[item] for item in items) for items in bins]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_local_search_preserves_items_and_never_lowers_sum_of_squared_loads(lengths):
    initial_bins = best_fit_decreasing(lengths, 30)
    bins = improve_packing(initial_bins, lengths, 30)
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    assert all(0 < load <= 30 for load in bin_totals(bins, lengths))
    assert (
        np.square(bin_totals(bins, lengths)).sum()
        >= np.square(bin_totals(initial_bins, lengths)).sum()
    )


def test_local_search_uses_fewer_bins_than_best_fit():
    lengths = [4, 4, 3, 3, 3, 3]
    initial_bins = best_fit_decreasing(lengths, 10)
    assert bin_totals(initial_bins, lengths) == [8, 9, 3]
    assert bin_totals(improve_packing(initial_bins, lengths, 10), lengths) == [10, 10]


def test_local_search_halves_wasted_capacity_on_hard_to_pack_lengths():
    rng = random.Random(0)
    lengths = [rng.randint(300, 900) for _ in range(5000)]
    initial_bins = best_fit_decreasing(lengths, 2048)
    lower_bound = sum(lengths) / 2048
    assert (
        len(improve_packing(initial_bins, lengths, 2048)) - lower_bound
        < (len(initial_bins) - lower_bound) / 2
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_packed_sequences_preserve_token_ids_of_every_document(spark, name, by_word):
    # Synthetic text with combining marks, unusual whitespace, and letters that change length when normalised.
    rng = random.Random(0)
    alphabet = " ae'ṣ́İΣ가क़ \u0085\x1cÅ7."
    texts = {
        length: "".join(rng.choices(alphabet, k=length)) for length in range(1, 120)
    }
    texts |= {200: "the " * 63, 201: "the " * 64, **edge_case_texts()}
    tokenizer_path = str(Path(os.environ["TOKENIZER_DIR"]) / name)
    packed_df = pack_documents(
        awkward(spark, texts), tokenizer_path, capacity=64, end_id=7, by_word=by_word
    )
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4")
        for row in records(assemble_sequences(packed_df))
    }

    token_ids_by_doc = {doc_id: [] for doc_id in texts}
    for row in records(packed_df.orderBy("piece")):
        assert row["start"] == len(token_ids_by_doc[row["doc_id"]]) == 64 * row["piece"]
        token_ids_by_doc[row["doc_id"]] += sequences[row["sequence_id"]][
            row["offset"] :
        ][: row["length"]].tolist()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in texts.items():
        assert token_ids_by_doc[doc_id] == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            7,
        ]
    assert max(map(len, sequences.values())) == 64
    assert sum(map(len, sequences.values())) == sum(map(len, token_ids_by_doc.values()))


def test_grouped_packing_is_independent_of_input_partitioning(spark):
    pieces_df = spark.range(3000).selectExpr(
        "id AS doc_id", "0 AS piece", "1 + id * id % 97 AS length"
    )
    packed_df, repacked_df = (
        place_pieces(pieces_df.repartition(num_partitions), 100, pieces_per_group=1000)
        for num_partitions in (2, 7)
    )
    assert sorted(collect_tuples(packed_df)) == sorted(collect_tuples(repacked_df))
    loads = [
        load
        for _, load in collect_tuples(packed_df.groupBy("sequence_id").sum("length"))
    ]
    assert max(loads) == 100
    assert len(loads) < 1.03 * sum(loads) / 100


def test_empty_input_produces_no_sequences(spark):
    assert pack_documents(
        documents(spark, []), resolve_tokenizer_file(), by_word=True
    ).isEmpty()
