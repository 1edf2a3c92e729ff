"""Shards contain every record exactly once, in a uniformly random order that depends only on the seed."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from ordermill.llm.sharding import _fisher_yates, shuffle_into_shards, write_shards
from tests.llm.corpus import awkward, documents, edge_case_texts
from tests.support import physical_plan, records, collect_tuples


@pytest.mark.parametrize("shards", [1, 7, 200])
def test_written_shards_are_balanced_and_contain_each_record_once(
    spark, tmp_path, shards
):
    texts = dict.fromkeys(range(100), "a copy") | edge_case_texts()
    rows = records(
        write_shards(awkward(spark, texts), str(tmp_path / "shards"), shards)
    )
    assert sorted(
        (row["record"]["doc_id"], row["record"]["text"]) for row in rows
    ) == sorted(texts.items())
    assert {row["record"]["shard"] for row in rows} == {"other"}
    slots_by_shard = [
        sorted(row["slot"] for row in rows if row["shard"] == shard)
        for shard in range(shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert {len(slots) for slots in slots_by_shard} <= {
        len(texts) // shards,
        len(texts) // shards + 1,
    }


def test_shuffle_order_depends_only_on_seed(spark):
    def get_shuffled_ids(num_partitions, seed):
        docs_df = documents(
            spark, ((doc_id, "a copy") for doc_id in range(2000)), num_partitions
        )
        sharded_df = shuffle_into_shards(docs_df, 4, seed, bucket_rows=16)
        return [
            doc_id
            for _, _, doc_id in sorted(
                collect_tuples(sharded_df, "shard", "slot", "record.doc_id")
            )
        ]

    baseline = get_shuffled_ids(1, seed=1)
    assert baseline == get_shuffled_ids(5, seed=1) != get_shuffled_ids(1, seed=2)
    assert sorted(baseline) == list(range(2000))
    assert sum(
        a < b for a, b in zip(baseline, baseline[1:], strict=False)
    ) == pytest.approx(1000, abs=60)
    assert sum(baseline[:500]) / 500 == pytest.approx(1000, abs=100)


def test_bucket_permutations_are_uniformly_distributed(spark):
    permutations_df = spark.range(12_000).select(_fisher_yates(lit(4), col("id")))
    permutation_counts = Counter(
        tuple(permutation) for (permutation,) in collect_tuples(permutations_df)
    )
    assert len(permutation_counts) == 24
    assert all(400 < count < 600 for count in permutation_counts.values())


def test_plan_has_no_python_udfs(spark):
    plan = physical_plan(
        shuffle_into_shards(
            spark.range(50).selectExpr("id AS doc_id", "'x' AS text"), 3
        )
    )
    assert not any(name in plan for name in ("Python", "Arrow", "Pandas"))


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert write_shards(documents(spark, []), str(tmp_path / "shards"), 3).isEmpty()
