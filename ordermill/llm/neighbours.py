"""Approximate nearest neighbour search by inner product, using a random projection forest.

The forest is built on a bounded sample, and every vector is assigned to one leaf per tree. Each query is routed
to leaves taken from the forest's priority queue, and the vectors in those leaves are ranked exactly. The search
budget is calibrated against a brute-force search on a sample of the queries.

Trees split by distance, not by inner product. Adding a coordinate that gives all indexed vectors the same norm
makes the two rankings equivalent (Bachrach et al. 2014).
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    mode,
    pmod,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)

from ordermill.llm.arrays import (
    to_arrow_lists,
    flatten_lists,
    lengths_to_offsets,
    is_run_start,
    ranges,
    run_offsets,
)
from ordermill.llm.forest import ProjectionForest
from ordermill.llm.tasks import (
    Columns,
    compute_group_count,
    map_batches,
    map_cogroups,
    map_groups,
)
from ordermill.operators.skew import Lookup
from ordermill.sources.storage import materialize, materialize_with_metrics

TILE_ROWS = 2048
CALIBRATION_QUERIES = 256

_RESULTS_PER_MERGE = 500_000
_CANDIDATES_SCHEMA = "query_id long, vec_ids array<long>, scores array<double>"


@dataclass(frozen=True)
class ForestIndex:
    """A forest, the maximum vector norm, and the materialized ``entries``: ``embedding``, ``vec_ids``, ``leaves``.

    Inputs need ``vec_id`` and ``embedding``; other columns are ignored. A row is dropped if its id is null, or its
    vector is null, zero, not of the most common dimension, or has a null or non-finite component. Rows are
    deduplicated by id, keeping the lexicographically largest vector. Empty inputs produce an empty result.
    """

    forest: ProjectionForest
    longest: float
    entries: DataFrame
    leaf_sizes: np.ndarray
    k: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        k: int,
        trees: int = 16,
        leaf_rows: int = 512,
        sample_bytes: int = 32 * 2**20,
    ) -> ForestIndex:
        """Index all vectors for top-``k`` search. Neither the sample nor the forest exceeds ``sample_bytes``.

        Duplicate vectors share one entry. It lists their ``k + 1`` smallest ids, the only ones that can win a tie.
        """
        valid = materialize(_filter_valid_vectors(vectors), "vectors")
        dimension = (
            valid.agg(mode(array_size("embedding"), deterministic=True)).first()[0] or 1
        )
        id_rank = row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
        ranked = valid.filter(array_size("embedding") == dimension).withColumn(
            "turn", id_rank
        )
        grouped = ranked.filter(col("turn") <= k + 1).groupBy("embedding")
        distinct, (count, max_norm) = materialize_with_metrics(
            grouped.agg(
                sort_array(collect_list("vec_id")).alias("vec_ids"),
                F.max("length").alias("length"),
            ),
            "distinct-vectors",
            F.count("*"),
            coalesce(F.max("length"), lit(1.0)),
        )

        sample = _sample_by_hash(
            distinct, "embedding", count, max(sample_bytes // (8 * dimension), 1)
        )
        num_leaves = min(
            compute_group_count(count, leaf_rows),
            compute_group_count(len(sample), trees),
        )
        points = _augment_vectors(
            flatten_lists(sample["embedding"])[0].reshape(-1, dimension).astype(float),
            max_norm,
        )
        forest = ProjectionForest.grow(
            points, trees, depth=max((num_leaves - 1).bit_length(), 1)
        )

        schema = f"{distinct.select('embedding', 'vec_ids').schema.toDDL()}, leaves array<int>"
        entries = materialize(
            map_batches(distinct, partial(_index_vectors, forest, max_norm), schema),
            "forest",
        )
        leaf_sizes = np.zeros(forest.thresholds.size, np.int64)
        leaf_counts = (
            entries.select(explode("leaves").alias("leaf"))
            .groupBy("leaf")
            .count()
            .toArrow()
        )
        leaf_sizes[leaf_counts["leaf"].to_numpy()] = leaf_counts["count"].to_numpy()
        return cls(forest, max_norm, entries, leaf_sizes, k)

    def search(self, queries: DataFrame, recall: float = 0.96) -> DataFrame:
        """Return each query's approximate neighbours: ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

        A query never matches its own id, and ties go to the smaller id. The number of vectors scanned per query
        is calibrated to reach the target ``recall`` on a sample of the queries.
        """
        valid = _filter_valid_vectors(queries).filter(
            array_size("embedding") == self.forest.normals.shape[2] - 1
        )
        query_df, (count,) = materialize_with_metrics(
            valid.drop("length"), "queries", F.count("*")
        )
        effort = (
            self._effort_for(
                _sample_by_hash(query_df, "vec_id", count, CALIBRATION_QUERIES), recall
            )
            if count
            else 0
        )
        route_batch = partial(_choose_leaves, self.forest, self.leaf_sizes, effort)
        routed, (num_probes,) = materialize_with_metrics(
            map_batches(
                query_df, route_batch, f"{query_df.schema.toDDL()}, leaves array<int>"
            ),
            "routes",
            F.sum(array_size("leaves")),
        )
        leaf_queries, leaf_entries = (
            df.withColumn("leaf", explode("leaves")).drop("leaves")
            for df in (routed, self.entries)
        )
        tile_keys = ["leaf", "visitor_part", "resident_part"]
        candidates = map_cogroups(
            *_tile_skewed_leaves(leaf_queries, leaf_entries),
            tile_keys,
            partial(_rank_exactly, self.k),
            _CANDIDATES_SCHEMA,
        )
        return _merge_top_k(
            candidates,
            self.k,
            compute_group_count(num_probes, max(_RESULTS_PER_MERGE // self.k, 1)),
        )

    def _effort_for(self, sample: pa.Table, recall: float) -> int:
        """Return the number of vectors to scan per query to reach the target ``recall`` on the sample."""
        candidates = map_batches(
            self.entries.drop("leaves"),
            partial(_rank_exactly, self.k, sample),
            _CANDIDATES_SCHEMA,
        )
        ground_truth = _merge_top_k(candidates, self.k, len(sample))
        neighbour_leaves = self.entries.select(
            explode("vec_ids").alias("vec_id"), "leaves"
        ).join(broadcast(ground_truth), "vec_id")
        leaf_sets_by_query = defaultdict(list)
        for query_id, leaves in neighbour_leaves.select("query_id", "leaves").collect():
            leaf_sets_by_query[query_id].append(set(leaves))

        scan_counts = []
        for query_id, direction in zip(
            sample["vec_id"].to_pylist(), _normalise_queries(sample), strict=True
        ):
            remaining, scanned, queue = (
                leaf_sets_by_query[query_id],
                0,
                self.forest.nearest_leaves(direction),
            )
            while remaining:
                leaf = next(queue)
                scanned += self.leaf_sizes[leaf]
                scan_counts += [scanned for leaves in remaining if leaf in leaves]
                remaining = [leaves for leaves in remaining if leaf not in leaves]
        # A vector is scanned at most once per tree, so this budget covers k other vectors, or all if fewer exist.
        min_effort = self.forest.trees * (self.k + 1)
        return max(
            int(np.quantile(scan_counts or [0], recall, method="higher")), min_effort
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return valid rows, deduplicated by id: ``vec_id``, ``embedding`` and ``length`` (its L2 norm)."""
    norm = sqrt(aggregate("embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    with_norm = vectors.select(
        col("vec_id").cast("long"), "embedding", norm.alias("length")
    )
    valid = with_norm.filter(
        col("vec_id").isNotNull() & (col("length") > 0) & (col("length") < float("inf"))
    )
    return (
        valid.groupBy("vec_id")
        .agg(F.max(struct("embedding", "length")).alias("row"))
        .select("vec_id", "row.*")
    )


def _sample_by_hash(
    rows: DataFrame, key: str, total_rows: int, max_rows: int
) -> pa.Table:
    """Collect a deterministic sample of up to ``max_rows`` rows, selected and ordered by a hash of ``key``."""
    hash_fraction = xxhash64(key) / 2.0**64 + 0.5
    return (
        rows.filter(hash_fraction * total_rows < 2 * max_rows)
        .orderBy(hash_fraction)
        .limit(max_rows)
        .toArrow()
    )


def _tile_skewed_leaves(
    leaf_queries: DataFrame, leaf_entries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides of each skewed leaf, replicating rows so every query bucket pairs with every entry bucket."""
    sides = {"visitor": leaf_queries, "resident": leaf_entries}
    bucket_counts = [
        df.groupBy("leaf").agg(ceil(F.count("*") / TILE_ROWS).alias(name))
        for name, df in sides.items()
    ]
    bucket_lookup = Lookup(bucket_counts[0].join(bucket_counts[1], "leaf"), ["leaf"])

    def salt_and_replicate(side: str, other: str, key: str) -> DataFrame:
        salted = bucket_lookup.join(sides[side]).withColumn(
            f"{side}_part", pmod(xxhash64(key), col(side))
        )
        return salted.withColumn(
            f"{other}_part", explode(sequence(lit(0), col(other) - 1))
        ).drop(side, other)

    return salt_and_replicate("visitor", "resident", "vec_id"), salt_and_replicate(
        "resident", "visitor", "vec_ids"
    )


def _merge_top_k(found: DataFrame, k: int, num_groups: int) -> DataFrame:
    """Merge partial candidate lists into the global top ``k`` for each query."""
    grouped = found.withColumn("group", pmod(xxhash64("query_id"), lit(num_groups)))
    return map_groups(
        grouped,
        ["group"],
        partial(_merge_candidates, k),
        "query_id long, rank int, vec_id long, score double",
    )


def _to_embedding_matrix(rows: pa.Table) -> np.ndarray:
    return flatten_lists(rows["embedding"])[0].reshape(len(rows), -1).astype(float)


def _augment_vectors(vectors: np.ndarray, longest: float) -> np.ndarray:
    scaled = vectors / longest
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.vecdot(scaled, scaled), 0))]
    )


def _normalise_queries(queries: pa.Table) -> np.ndarray:
    vectors = _to_embedding_matrix(queries)
    return np.column_stack(
        [
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True),
            np.zeros(len(vectors)),
        ]
    )


def _index_vectors(
    forest: ProjectionForest, longest: float, batch: pa.Table
) -> Columns:
    leaves = forest.leaves_of(_augment_vectors(_to_embedding_matrix(batch), longest))
    leaf_lists = to_arrow_lists(
        leaves.ravel(), np.arange(len(batch) + 1) * forest.trees
    )
    return {
        "embedding": batch["embedding"],
        "vec_ids": batch["vec_ids"],
        "leaves": leaf_lists,
    }


def _choose_leaves(
    forest: ProjectionForest, leaf_sizes: np.ndarray, effort: int, batch: pa.Table
) -> Columns:
    leaf_lists = []
    for direction in _normalise_queries(batch):
        leaves, scanned = [], 0
        for leaf in forest.nearest_leaves(direction):
            leaves.append(leaf)
            if (scanned := scanned + leaf_sizes[leaf]) >= effort:
                break
        leaf_lists.append(np.array(leaves, np.int32))
    return {
        "vec_id": batch["vec_id"],
        "embedding": batch["embedding"],
        "leaves": leaf_lists,
    }


def _rank_exactly(k: int, queries: pa.Table, entries: pa.Table) -> Columns:
    """Return each query's top ``k`` matches in ``entries`` by exact inner product, excluding self-matches."""
    query_matrix = _to_embedding_matrix(queries)
    entry_matrix = _to_embedding_matrix(entries)
    query_ids = queries["vec_id"].to_numpy()
    products = query_matrix @ entry_matrix.T
    kth = max(len(entries) - k - 1, 0)
    rows, columns = np.nonzero(
        products >= np.partition(products, kth, axis=1)[:, kth, None]
    )
    # Rescore each pair: matrix product rounding depends on shape, and a pair must score the same in every leaf.
    scores = np.concatenate(
        [
            (entry_matrix[cols] * query_matrix[row]).sum(axis=1)
            for row, cols in enumerate(np.split(columns, run_offsets(rows)[1:-1]))
        ]
    )
    all_ids, id_offsets = flatten_lists(entries["vec_ids"])
    id_counts = np.diff(id_offsets)[columns]
    rows, scores, ids = (
        np.repeat(rows, id_counts),
        np.repeat(scores, id_counts),
        all_ids[ranges(id_offsets[columns], id_counts)],
    )
    non_self = np.flatnonzero(ids != query_ids[rows])
    top_k = non_self[
        _select_top_k(k, rows[non_self], ids[non_self], scores[non_self])[0]
    ]
    offsets = lengths_to_offsets(np.bincount(rows[top_k], minlength=len(queries)))
    return {
        "query_id": query_ids,
        "vec_ids": to_arrow_lists(ids[top_k], offsets),
        "scores": to_arrow_lists(scores[top_k], offsets),
    }


def _merge_candidates(k: int, found: pa.Table) -> Columns:
    (ids, offsets), (scores, _) = flatten_lists(found["vec_ids"]), flatten_lists(
        found["scores"]
    )
    query_ids = np.repeat(found["query_id"].to_numpy(), np.diff(offsets))
    top_k, ranks = _select_top_k(k, query_ids, ids, scores)
    return {
        "query_id": query_ids[top_k],
        "rank": ranks,
        "vec_id": ids[top_k],
        "score": scores[top_k],
    }


def _select_top_k(
    k: int, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and ranks of each query's top ``k`` distinct ids, sorted by query and rank."""
    order = np.lexsort((ids, -scores, queries))
    order = order[is_run_start(queries[order], ids[order])]
    ranks = ranges(1, np.diff(run_offsets(queries[order])))
    return order[ranks <= k], ranks[ranks <= k]
