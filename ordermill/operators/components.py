"""Connected components by randomised contraction.

Each iteration assigns new random ranks to the nodes, merges each node into the lowest-ranked node reachable
within a chunk of edges, and continues with the edges between the merged groups. The graph shrinks by a constant
factor each time, so the number of iterations is logarithmic in its size, even for a path graph.
See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64
from pyspark.sql.types import LongType, StructType

from ordermill.operators.skew import Lookup
from ordermill.sources.storage import write_table, work_folder

EDGES_PER_CHUNK = 500_000


def with_component(
    nodes: DataFrame, edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Add a ``component`` label that two rows share if and only if their nodes are connected.

    ``nodes`` has a non-null integer or string ``node`` column, which may contain duplicates. ``edges`` has
    two such columns, ``a`` and ``b``, and paths may pass through nodes that are not in ``nodes``.
    """
    work_dir = work_folder(nodes.sparkSession, "edges")
    mappings: list[Lookup] = []
    while edge_count := (
        edges := write_table(edges.filter("a <> b"), work_dir / f"pass-{len(mappings)}")
    ).count():
        # Coalesce because fuller chunks merge more nodes per iteration.
        coalesced = edges.coalesce(-(-edge_count // edges_per_chunk))
        mapping = Lookup(
            _find_local_representatives(coalesced, len(mappings), edges_per_chunk),
            ["node"],
        )
        mappings.append(mapping)
        contracted = _map_to_representatives(
            _map_to_representatives(edges, "a", mapping), "b", mapping, like=edges
        )
        edges = contracted.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()
    work_dir.remove()

    # Compose the mappings in reverse, starting from the last and smallest, so each is read only once.
    while len(mappings) > 1:
        later, earlier = mappings.pop(), mappings.pop()
        intermediate = earlier.table.withColumnRenamed("_leader", "step")
        mappings.append(
            Lookup(
                _map_to_representatives(intermediate, "step", later).withColumnRenamed(
                    "step", "_leader"
                ),
                ["node"],
            )
        )
    singletons = nodes.withColumn("component", col("node"))
    return (
        _map_to_representatives(singletons, "component", mappings[0])
        if mappings
        else singletons
    )


def _map_to_representatives(
    df: DataFrame, column: str, mapping: Lookup, like: DataFrame | None = None
) -> DataFrame:
    """Replace each node in ``column`` with its representative, leaving unmapped nodes unchanged."""
    joined = mapping.join(df, "left", [column], like)
    return joined.withColumn(column, coalesce("_leader", column)).drop("_leader")


def _find_local_representatives(
    edges: DataFrame, seed: int, edges_per_chunk: int
) -> DataFrame:
    """Map each node to the lowest-ranked node it is connected to within any bounded chunk of edges.

    The task functions are nested so they are serialised by value and executors need not import this package.
    """

    def find_chunk_representatives(chunk: pa.Table) -> pa.Table:
        endpoints = (
            pa.chunked_array(chunk["a"].chunks + chunk["b"].chunks)
            .combine_chunks()
            .dictionary_encode()
        )
        codes = endpoints.indices.to_numpy()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[codes] = np.concatenate(
            [chunk["rank_a"].to_numpy(), chunk["rank_b"].to_numpy()]
        )
        rank_order = np.argsort(ranks)
        a, b = np.split(np.argsort(rank_order)[codes], 2)
        root = np.arange(len(ranks))
        while not np.array_equal(root[a], root[b]):
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while not np.array_equal(root, root[root]):
                root = root[root]
        nodes = endpoints.dictionary.take(rank_order)
        return pa.table(
            {"node": nodes, "leader": nodes.take(root), "rank": ranks[rank_order][root]}
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_chunk:
                yield from find_chunk_representatives(
                    pa.Table.from_batches(buffer)
                ).to_batches()
                buffer = []
        if buffer:
            yield from find_chunk_representatives(
                pa.Table.from_batches(buffer)
            ).to_batches()

    node_type = edges.schema["a"].dataType
    schema = (
        StructType()
        .add("node", node_type)
        .add("leader", node_type)
        .add("rank", LongType())
    )
    ranked = edges.withColumns(
        {f"rank_{endpoint}": xxhash64(lit(seed), endpoint) for endpoint in "ab"}
    )
    return (
        ranked.mapInArrow(process_partition, schema)
        .groupBy("node")
        .agg(min_by("leader", "rank").alias("_leader"))
    )
