"""Exact Jaccard similarity self-join of documents on their word n-grams (shingles).

1. Deduplicate documents with identical shingle sets, keeping the smallest id as the representative.
2. Split each size band into candidate clusters (neighbourhoods) by prefix filtering on the rarest keys from
   :meth:`JaccardSimilarity.part_keys`. No similar pair spans two neighbourhoods. A set that shares only
   boilerplate with other sets belongs to none.
3. Split each neighbourhood into blocks and compare each pair of blocks (a tile) in one task. Popcounts of
   hashed bitmaps give an upper bound on each overlap, and pairs that pass this filter are verified exactly
   using sorted arrays.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ordermill.llm.arrays import assign_buckets, list_sums, mix_hashes, is_run_start
from ordermill.llm.documents import select_document_texts
from ordermill.llm.shingles import JaccardSimilarity
from ordermill.llm.tasks import (
    Columns,
    compute_group_count,
    map_groups,
    map_texts,
    materialize_bulk,
    group_runs_by_key,
)
from ordermill.operators.components import with_component
from ordermill.operators.skew import Lookup, with_group_totals
from ordermill.sources.storage import materialize

# Maximum block size. Blocks are also capped at one task's share of all sets, unless that is too small to be efficient.
BLOCK_SETS = 2048
BLOCK_SHINGLES = 1_000_000

_MIN_BLOCK_SETS = 80
_SHINGLES_PER_KEY_BUCKET = 2_000_000
_KEYS_SCHEMA = "bucket long, keys array<long>, doc_ids array<long>, bands array<byte>, spare array<int>, known array<boolean>"


class JaccardJoin:
    """Find document pairs whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text with fewer than ``width`` words is
    treated as a single shingle. A null text, or one without words, has no shingles and matches nothing.
    The threshold is inclusive. Ids and other columns follow the input conventions of :mod:`ordermill.llm`.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        block_sets: int = BLOCK_SETS,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "The width must be positive, and the threshold above 0 and at most 1"
            )
        self._similarity = JaccardSimilarity(
            width, Fraction(threshold).limit_denominator(10**6)
        )
        self._texts = select_document_texts(docs)
        fingerprints = map_texts(
            self._texts,
            partial(_fingerprint_sets, self._similarity),
            "doc_id long, n_shingles long, low long, high long",
        )
        sets = materialize_bulk(fingerprints, "shingle-sets")
        (total_shingles,) = sets.agg(F.sum("n_shingles")).first()
        self._sizes = sets.select("doc_id", "n_shingles")
        self._copies = Lookup(_copies(sets), ["doc_id"])
        self._members = self._neighbourhoods(
            compute_group_count(total_shingles, _SHINGLES_PER_KEY_BUCKET)
        )
        sets_per_task = self._members.count() // int(
            docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self._block_sets = min(block_sets, max(sets_per_task, _MIN_BLOCK_SETS))

    def membership(self) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and ``representative`` (smallest id with the same set)."""
        joined = self._copies.join(self._sizes, "left")
        return joined.withColumn("representative", coalesce("representative", "doc_id"))

    def pairs(self) -> DataFrame:
        """Return all similar pairs of representatives as ``a``, ``b`` and ``similarity``, with ``a < b``."""
        members = self._members.withColumns(
            {"group": col("doc_id"), "settled": lit(False)}
        )
        return self._compare(self._all_tiles(members), spanning=False).distinct()

    def components(self) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (smallest id in its component).

        Pairs that are already connected are skipped, so a large cluster of near-duplicates costs about three
        scans: two rounds of random blocking connect nearly all of it, and only the remaining documents are
        then compared exhaustively.
        """
        members = with_group_totals(
            self._members, ["neighbourhood"], self._blocks(lit(True)).alias("blocks")
        )
        edges = materialize(
            self._compare(_build_sample_tiles(members), spanning=True).select("a", "b"),
            "links",
        )
        multi_block = members.filter("blocks > 1").drop("blocks")
        if not multi_block.isEmpty():
            extra_edges = self._compare(
                self._all_tiles(_mark_largest_groups(multi_block, edges)), spanning=True
            )
            edges = edges.unionByName(extra_edges.select("a", "b"))

        labelled = with_component(
            self.membership().withColumnRenamed("representative", "node"), edges
        )
        groups = labelled.groupBy("component").agg(
            F.min("doc_id").alias("smallest"), count("*").alias("size")
        )
        with_min_id = Lookup(
            groups.filter("size > 1").drop("size"), ["component"]
        ).join(labelled, "left")
        return with_min_id.select(
            "doc_id", "n_shingles", coalesce("smallest", "doc_id").alias("component_id")
        )

    def _neighbourhoods(self, buckets: int) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``neighbourhood`` for each size band where a set may have a match."""
        deduplicated = self._copies.join(self._texts, "left_anti")
        # Sort for determinism, so that a retried task builds the same batches and routes every key the same way.
        sorted_texts = deduplicated.sortWithinPartitions("doc_id")
        bucketed_keys = map_texts(
            sorted_texts,
            partial(_scatter_keys, self._similarity, buckets),
            _KEYS_SCHEMA,
        )
        shared = map_groups(
            bucketed_keys,
            ["bucket"],
            _find_shared_keys,
            "key long, doc_id long, band int, spare int",
        )
        postings = materialize_bulk(shared, "shared-keys").withColumn(
            "node", xxhash64("doc_id", "band")
        )

        # Keys shared by the same sets map to one hub node, so a near-duplicate pair yields two edges, not hundreds.
        key_stats = with_group_totals(
            postings, ["key"], count("*").alias("holders"), bit_xor("node").alias("hub")
        )
        rarest_first = sort_array(collect_list(struct("holders", "key", "hub")))["hub"]
        prefix_length = greatest(count("*") - col("spare"), lit(0)).cast("int")
        hubs = array_distinct(F.slice(rarest_first, 1, prefix_length))
        candidates = (
            key_stats.groupBy("doc_id", "node", "spare")
            .agg(hubs.alias("hubs"))
            .filter(array_size("hubs") > 0)
        )
        nodes = materialize(candidates, "candidates")
        edges = nodes.select(col("node").alias("a"), explode("hubs").alias("b"))
        labelled = with_component(nodes.select("doc_id", "node"), edges)
        members = labelled.select(
            "doc_id", col("component").alias("neighbourhood")
        ).join(self._sizes, "doc_id")
        return materialize(members, "neighbourhoods")

    def _blocks(self, condition: Column) -> Column:
        """Return the number of blocks needed for the neighbourhood members that match ``condition``."""
        total_shingles = F.sum(when(condition, col("n_shingles")).otherwise(0))
        return ceil(
            greatest(
                count_if(condition) / self._block_sets, total_shingles / BLOCK_SHINGLES
            )
        )

    def _all_tiles(self, members: DataFrame) -> DataFrame:
        """Build tiles covering every pair in a neighbourhood, except pairs where both members are ``settled``."""
        settled = col("settled")
        unsettled_blocks = col("loose")
        settled_blocks = col("firm")
        with_block_counts = with_group_totals(
            members,
            ["neighbourhood"],
            self._blocks(~settled).alias("loose"),
            self._blocks(settled).alias("firm"),
        )
        id_hash = xxhash64("doc_id")
        block = when(
            settled, unsettled_blocks + pmod(id_hash, settled_blocks)
        ).otherwise(pmod(id_hash, unsettled_blocks))
        partners = sequence(
            lit(0),
            when(settled, unsettled_blocks).otherwise(unsettled_blocks + settled_blocks)
            - 1,
        )
        return with_block_counts.filter(unsettled_blocks > 0).select(
            "doc_id",
            "group",
            "neighbourhood",
            block.alias("block"),
            partners.alias("partners"),
        )

    def _compare(self, assignments: DataFrame, spanning: bool) -> DataFrame:
        """Compare each member's ``block`` with every block in its ``partners`` and return the similar pairs."""
        rows = (
            Lookup(assignments, ["doc_id"])
            .join(self._texts)
            .withColumn("partner", explode("partners"))
            .drop("partners")
        )
        tiles = rows.withColumns(
            {"left": least("block", "partner"), "right": greatest("block", "partner")}
        )
        compare_fn = partial(_compare_tile, self._similarity, spanning)
        return map_groups(
            tiles,
            ["neighbourhood", "left", "right"],
            compare_fn,
            "a long, b long, similarity double",
        )


def _copies(sets: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``representative`` for documents whose shingle set duplicates that of a smaller id."""
    digest_cols = ["n_shingles", "low", "high"]
    non_empty = sets.filter("n_shingles > 0")
    groups = non_empty.groupBy(*digest_cols).agg(
        F.min("doc_id").alias("representative"), count("*").alias("size")
    )
    joined = Lookup(groups.filter("size > 1").drop("size"), digest_cols).join(non_empty)
    return joined.filter("doc_id <> representative").select("doc_id", "representative")


def _build_sample_tiles(members: DataFrame) -> DataFrame:
    """Pair each block only with itself. Neighbourhoods with multiple ``blocks`` get two independent random splits."""
    split_index = explode(sequence(lit(0), (col("blocks") > 1).cast("int")))
    block = col("division") * col("blocks") + pmod(
        xxhash64("division", "doc_id"), col("blocks")
    )
    tile_cols = {"group": col("doc_id"), "block": block, "partners": array(block)}
    return (
        members.withColumn("division", split_index)
        .withColumns(tile_cols)
        .select("doc_id", "neighbourhood", *tile_cols)
    )


def _mark_largest_groups(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each member's connected component as ``group``, and flag the largest per neighbourhood as ``settled``."""
    grouped = with_component(
        members.withColumn("node", col("doc_id")), edges
    ).withColumnRenamed("component", "group")
    sizes = grouped.groupBy("neighbourhood", "group").count()
    largest = sizes.groupBy("neighbourhood").agg(
        max_by("group", "count").alias("largest")
    )
    return (
        Lookup(largest, ["neighbourhood"])
        .join(grouped)
        .withColumn("settled", col("group") == col("largest"))
    )


def _fingerprint_sets(similarity: JaccardSimilarity, batch: pa.Table) -> Columns:
    """Compute the size and a 128-bit digest of each shingle set."""
    sets = similarity.sets(batch["text"])
    low, high = (
        list_sums(hashes, sets.offsets).view(np.int64)
        for hashes in (sets.hashes, mix_hashes(sets.hashes))
    )
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": sets.sizes,
        "low": low,
        "high": high,
    }


def _scatter_keys(
    similarity: JaccardSimilarity, buckets: int, batch: pa.Table
) -> Columns:
    """Route each key to its hash bucket once. Duplicates are known to be shared, so they are salted across buckets."""
    keys, set_indices, bands, spare = similarity.part_keys(
        similarity.sets(batch["text"])
    )
    doc_ids = batch["doc_id"].to_numpy()[set_indices]
    is_shared, duplicates = _find_duplicate_keys(keys)
    bucket = assign_buckets(keys, buckets)
    bucket[duplicates] = assign_buckets(
        mix_hashes(keys[duplicates] + doc_ids[duplicates].view(np.uint64)), buckets
    )
    order = np.argsort(bucket.astype(np.min_scalar_type(buckets)), kind="stable")
    return group_runs_by_key(
        "bucket",
        bucket[order],
        keys=keys[order].view(np.int64),
        doc_ids=doc_ids[order],
        bands=bands[order].astype(np.int8),
        spare=spare[order].astype(np.int32),
        known=is_shared[order],
    )


def _find_shared_keys(bucket: pa.Table) -> Columns:
    keys, doc_ids, bands, spare, known_shared = (
        pc.list_flatten(bucket[name]).to_numpy()
        for name in ("keys", "doc_ids", "bands", "spare", "known")
    )
    rows = np.flatnonzero(known_shared | _find_duplicate_keys(keys)[0])
    return {
        "key": keys[rows],
        "doc_id": doc_ids[rows],
        "band": bands[rows],
        "spare": spare[rows],
    }


def _find_duplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the keys that occur more than once, and the indices of all but one occurrence of each key."""
    order = np.argsort(keys)
    duplicates = np.flatnonzero(~is_run_start(keys[order]))
    is_shared = np.zeros(len(keys), bool)
    is_shared[order[duplicates]] = is_shared[order[duplicates - 1]] = True
    return is_shared, order[duplicates]


def _compare_tile(
    similarity: JaccardSimilarity, spanning: bool, tile: pa.Table
) -> Columns:
    """Find similar pairs between the left and right blocks. If ``spanning``, emit only edges that merge two groups."""
    sets = similarity.sets(tile["text"])
    sizes, bitmaps = sets.sizes, sets.bitmaps()
    doc_ids = tile["doc_id"].to_numpy()
    blocks = tile["block"].to_numpy()
    groups = tile["group"].to_numpy().copy()
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("left", "right")
    )
    is_same_block = tile["left"][0] == tile["right"][0]
    edges = {"a": [], "b": [], "similarity": []}
    for position, i in enumerate(left):
        candidates = right[position + 1 :] if is_same_block else right
        passes_size_filter = similarity.holds(
            np.minimum(sizes[i], sizes[candidates]), sizes[i] + sizes[candidates]
        )
        candidates = candidates[passes_size_filter & (groups[candidates] != groups[i])]
        size_sums = sizes[i] + sizes[candidates]
        hamming_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[i]).sum(
            axis=1, dtype=np.int64
        )
        for j in candidates[
            similarity.holds((size_sums - hamming_distances) // 2, size_sums)
        ]:
            if groups[j] == groups[i]:
                continue
            overlap = sets.overlap(i, j)
            size_sum = sizes[i] + sizes[j]
            if similarity.holds(overlap, size_sum):
                edges["a"].append(min(doc_ids[i], doc_ids[j]))
                edges["b"].append(max(doc_ids[i], doc_ids[j]))
                edges["similarity"].append(overlap / (size_sum - overlap))
                if spanning:
                    groups[groups == groups[j]] = groups[i]
    return edges
