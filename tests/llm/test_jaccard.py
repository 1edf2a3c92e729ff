"""Test that the Jaccard similarity join finds the same pairs as a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ordermill.llm import jaccard
from ordermill.llm.jaccard import JaccardJoin
from ordermill.llm.shingles import JaccardSimilarity
from tests.llm.corpus import (
    awkward,
    collect_by_doc_id,
    documents,
    replace_random_words,
    edge_case_texts,
    random_text,
)
from tests.support import collect_tuples


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(shingle_sets, threshold):
    pairs = combinations(
        sorted(doc_id for doc_id in shingle_sets if shingle_sets[doc_id]), 2
    )
    similarities = {
        (a, b): Fraction(
            overlap := len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap,
        )
        for a, b in pairs
    }
    return {
        pair: float(similarity)
        for pair, similarity in similarities.items()
        if similarity >= Fraction(str(threshold))
    }


def reference_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def near_duplicate_texts():
    """Generate clusters near the similarity threshold and size-band boundaries, a long chain, and one large cluster."""
    texts = []
    for num_words in (1, 2, 3, 4, 6, 10, 17, 33, 34, 66, 130, 400):
        base = random_text(num_words, num_words)
        texts += [
            base,
            base.upper(),
            *(
                replace_random_words(base, num_edits, min(num_edits, num_words))
                for num_edits in (1, 2, 4)
            ),
        ]
        texts += [
            " ".join(base.split()[:-num_dropped]) for num_dropped in (1, 3, 7, 13)
        ]
    texts += [
        " ".join(random_text(500, 400).split()[start : start + 100])
        for start in range(0, 120, 4)
    ]
    texts += [
        replace_random_words(random_text(501, 200), seed, 1 + seed % 5 // 2 * 2)
        for seed in range(90)
    ]
    texts += [random_text(seed, 12, vocabulary=2) for seed in range(30)]
    random.Random(0).shuffle(texts)
    return dict(enumerate(texts)) | edge_case_texts()


@pytest.mark.parametrize(
    ("width", "threshold", "block_sets"), [(3, 0.9, 8), (5, 0.8, 2048), (1, 0.4, 40)]
)
def test_pairs_and_components_match_brute_force(
    spark, monkeypatch, width, threshold, block_sets
):
    monkeypatch.setattr(jaccard, "_SHINGLES_PER_KEY_BUCKET", 100 * block_sets)
    texts = near_duplicate_texts()
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    similar_pairs = brute_force_similar_pairs(shingle_sets, threshold)
    component_ids = reference_components(shingle_sets, similar_pairs)
    join = JaccardJoin(awkward(spark, texts), width, threshold, block_sets)

    actual = collect_by_doc_id(join.components(), "n_shingles", "component_id")
    assert actual == {
        doc_id: (len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    }
    representatives = reference_components(
        shingle_sets,
        [pair for pair, similarity in similar_pairs.items() if similarity == 1],
    )
    assert collect_by_doc_id(join.membership(), "representative") == representatives
    representative_pairs = [
        (a, b, similarity)
        for (a, b), similarity in similar_pairs.items()
        if (representatives[a], representatives[b]) == (a, b)
    ]
    assert sorted(collect_tuples(join.pairs())) == representative_pairs


def test_keys_are_shuffled_to_buckets_as_typed_arrays(spark, monkeypatch):
    dtypes_by_keys = {}
    original_map_groups = jaccard.map_groups

    def map_groups_spy(df, keys, func, schema):
        dtypes_by_keys[tuple(keys)] = dict(df.dtypes)
        return original_map_groups(df, keys, func, schema)

    monkeypatch.setattr(jaccard, "map_groups", map_groups_spy)
    JaccardJoin(documents(spark, [(1, random_text(1, 50))]))
    assert "binary" not in dtypes_by_keys[("bucket",)].values()
    assert dtypes_by_keys[("bucket",)]["keys"] == "array<bigint>"


def test_similarity_threshold_is_inclusive(spark):
    texts = {1: "a b c d e f g h i j", 2: "a b c d e f g h i", 3: "a b c d e f g h k"}
    components_df = JaccardJoin(documents(spark, texts.items()), 1, 0.9).components()
    assert collect_by_doc_id(components_df, "component_id") == {1: 1, 2: 1, 3: 3}


def test_documents_that_share_only_boilerplate_are_never_compared(spark):
    texts = {
        seed: f"{random_text(-1, 40)} {random_text(seed + 2, 200)}"
        for seed in range(300)
    }
    assert JaccardJoin(documents(spark, texts.items()))._members.isEmpty()


def test_bitmap_distance_is_lower_bound_on_symmetric_difference():
    texts = [replace_random_words(random_text(0, 80), seed, seed) for seed in range(30)]
    shingle_sets = JaccardSimilarity(3, Fraction(1, 2)).sets(pa.chunked_array([texts]))
    bitmaps = shingle_sets.bitmaps()
    for a, b in combinations(range(len(texts)), 2):
        symmetric_diff_size = len(shingles(texts[a], 3) ^ shingles(texts[b], 3))
        assert (
            symmetric_diff_size / 3
            <= np.bitwise_count(bitmaps[a] ^ bitmaps[b]).sum()
            <= symmetric_diff_size
        )


@pytest.mark.parametrize("texts", [{}, {1: None, 2: "", 3: " "}])
def test_empty_or_blank_input_produces_no_matches(spark, texts):
    components_df = JaccardJoin(documents(spark, texts.items())).components()
    assert collect_by_doc_id(components_df, "component_id") == {
        doc_id: doc_id for doc_id in texts
    }
