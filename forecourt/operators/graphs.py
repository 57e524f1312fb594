"""Connected components and PageRank on a DataFrame of `src` and `dst` edges.

Each iteration is written to shared storage, so losing an executor recomputes at most one iteration.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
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
    min_by,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from forecourt.operators.frames import skew_join_lookup
from forecourt.schemas import table
from forecourt.session import checkpointed, stored

# Adjacency lists longer than this are sharded across multiple rows, and therefore multiple tasks.
LINKS_PER_SHARD = 10_000
LINKS_PER_TASK = 5_000_000

# Number of Arrow batches of edges that a task processes at a time, which bounds its memory usage.
BATCHES_PER_BLOCK = 100


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("src") != col("dst"))
    return non_loop_edges.select(
        least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    ).distinct()


def label_components(left: np.ndarray, right: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node with the smallest node ID in its connected component. Nodes are numbered from 0."""
    labels = np.arange(n_nodes)
    while (labels_differ := labels[left] != labels[right]).any():
        left = labels[left[labels_differ]]
        right = labels[right[labels_differ]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, next_labels := labels[labels]):
            labels = next_labels
    return labels


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Choose each node's `leader`: the lowest-hash node connected to it within any single block of edges."""

    def find_local_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while block := list(islice(batches, BATCHES_PER_BLOCK)):
            src, dst, src_hash, dst_hash = (
                column.chunks for column in pa.Table.from_batches(block).columns
            )
            endpoints = pa.chunked_array(src + dst)
            nodes = endpoints.take(
                pc.sort_indices(pa.chunked_array(src_hash + dst_hash))
            ).unique()
            leaders = nodes.take(
                label_components(
                    *np.split(pc.index_in(endpoints, nodes).to_numpy(), 2), len(nodes)
                )
            )
            yield pa.record_batch({"node": nodes, "leader": leaders})

    def hash_column(name: str) -> Column:
        return xxhash64(lit(seed), name)

    node_type = edges.schema["src"].dataType
    hashed_edges = edges.select(
        "src",
        "dst",
        hash_column("src").alias("src_hash"),
        hash_column("dst").alias("dst_hash"),
    )
    candidates = hashed_edges.mapInArrow(
        find_local_leaders, table(node=node_type, leader=node_type)
    )
    return candidates.groupBy("node").agg(
        min_by("leader", hash_column("leader")).alias("leader")
    )


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `column` with its leader, leaving nodes without a leader unchanged."""
    lookup = leaders.select(col("node").alias(column), col("leader").alias("_leader"))
    return (
        skew_join_lookup(df, lookup, [column], "left")
        .withColumn(column, coalesce("_leader", column))
        .drop("_leader")
    )


def with_leaders(nodes: DataFrame, column: str, edges: DataFrame) -> DataFrame:
    """Add a `leader` column that uniquely identifies the connected component of the node in `column`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node into its
    leader and drops the resulting self-loops, until no edges remain. The graph shrinks by a constant factor
    per iteration, even with long paths or high-degree nodes.
    """
    leader_mappings = []
    edges = stored(_normalize_edges(edges), "edges")
    while not edges.isEmpty():
        leaders = stored(_choose_leaders(edges, seed=len(leader_mappings)), "leaders")
        edges = stored(
            _normalize_edges(
                _replace_with_leaders(
                    _replace_with_leaders(edges, "src", leaders), "dst", leaders
                )
            ),
            "edges",
        )
        leader_mappings.append(leaders)

    # Compose the mappings in reverse order, so each join is only as large as that iteration's graph.
    resolved = None
    for leaders in reversed(
        [nodes.withColumn("leader", col(column)), *leader_mappings]
    ):
        resolved = (
            leaders
            if resolved is None
            else _replace_with_leaders(leaders, "leader", resolved)
        )
    return stored(resolved, "members")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each distinct `node` with its `component` (the smallest node in it) and that component's `size`."""
    members = with_leaders(nodes.select("node"), "node", edges)
    components = members.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return skew_join_lookup(members, components, ["leader"]).drop("leader")


def page_rank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    links_per_shard: int = LINKS_PER_SHARD,
) -> DataFrame:
    """Compute `in_links`, `out_links` and PageRank `score` per `node`, ignoring duplicate edges and self-loops."""
    edges = stored(
        edges.filter(col("src") != col("dst")).select("src", "dst").distinct(), "edges"
    )
    endpoints = edges.select(posexplode(array("src", "dst")).alias("is_target", "node"))
    degrees = endpoints.groupBy("node").agg(
        count_if(col("is_target") == 1).alias("in_links"),
        count_if(col("is_target") == 0).alias("out_links"),
    )
    nodes = stored(degrees, "nodes")
    n_nodes, n_links = nodes.agg(count("*"), F.sum("out_links")).first()
    if not n_nodes:
        return nodes.withColumn("score", lit(0.0))
    n_partitions = max(
        edges.sparkSession.sparkContext.defaultParallelism, n_links // LINKS_PER_TASK
    )
    n_shards = ceil(col("out_links") / links_per_shard)

    # The cached adjacency lists keep their partitioning, so the join shuffles only the scores.
    links = (
        edges.join(nodes, col("src") == col("node"))
        .select("node", pmod(xxhash64("dst"), n_shards).alias("shard"), "dst")
        .repartition(n_partitions, "node", "shard")
        .groupBy("node", "shard")
        .agg(collect_list("dst").alias("targets"))
        .persist()
    )
    scores = nodes.withColumn("score", lit(1 / n_nodes))
    try:
        for _ in range(iterations):
            shard_contributions = scores.filter(col("out_links") > 0).select(
                "node",
                explode(sequence(lit(0), n_shards - 1)).alias("shard"),
                (damping * col("score") / col("out_links")).alias("inflow"),
            )
            contributions = links.join(shard_contributions, ["node", "shard"]).select(
                explode("targets").alias("node"), "inflow"
            )
            node_totals = checkpointed(
                contributions.unionByName(
                    nodes.withColumn("inflow", lit(0.0)), allowMissingColumns=True
                )
                .groupBy("node")
                .agg(
                    *(
                        F.sum(name).alias(name)
                        for name in ("in_links", "out_links", "inflow")
                    )
                )
            )
            # Redistribute the rank mass lost to damping and dangling nodes evenly across all nodes.
            residual_mass = 1 - node_totals.agg(F.sum("inflow")).first()[0]
            scores = node_totals.withColumn(
                "score", col("inflow") + residual_mass / n_nodes
            )
    finally:
        links.unpersist()
    return scores.select("node", "in_links", "out_links", "score")
