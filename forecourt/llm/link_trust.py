"""Compute TrustRank and Anti-TrustRank scores over the host link graph.

Trust is personalized PageRank from trusted seeds (Gyöngyi, Garcia-Molina and Pedersen, 2004), on the assumption
that good hosts rarely link to bad ones. Distrust is the same walk from blocked seeds over reversed edges (Krishnan
and Raj, 2006), which penalizes hosts that link to bad ones. Both walks run together as disjoint subgraphs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from forecourt.operators.frames import skew_join_lookup
from forecourt.operators.graphs import LINKS_PER_SHARD, LINKS_PER_TASK
from forecourt.session import cached, checkpointed, stored

DAMPING = 0.85
ITERATIONS = 20
ITERATIONS_PER_CHECKPOINT = 2

NODE = ["trusted", "host"]
SHARD = [*NODE, "shard"]


def _build_transitions(edges: DataFrame) -> DataFrame:
    """Return a forward (trust) and a reverse (distrust) transition per distinct edge, excluding self-loops."""
    directions = [
        struct(
            lit(trusted).alias("trusted"),
            col(host).alias("host"),
            col(target).alias("target"),
        )
        for trusted, host, target in ((True, "src", "dst"), (False, "dst", "src"))
    ]
    links = edges.filter(col("src") != col("dst")).select("src", "dst").distinct()
    return stored(links, "host-links").select(inline(array(*directions)))


def propagate_trust(
    edges: DataFrame,
    seeds: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    links_per_shard: int = LINKS_PER_SHARD,
) -> DataFrame:
    """Compute `trust` and `distrust` for each `host` from edges (`src`, `dst`) and seeds (`host`, `trusted`).

    Scores are not normalized to sum to one, so thresholds are independent of graph size: each seed starts at 1,
    and a host distributes a `damping` fraction of its score evenly across its edges. Edges and seeds are
    deduplicated. Self-loops and rows containing nulls are ignored.
    """
    transitions = _build_transitions(edges)
    seed_rows = (
        seeds.select(NODE).dropna().withColumns({"seed": lit(1.0), "degree": lit(0)})
    )
    degree_rows = transitions.select(NODE).withColumns(
        {"seed": lit(0.0), "degree": lit(1)}
    )
    agg_exprs = F.max("seed").alias("score"), F.sum("degree").alias("degree")
    nodes = stored(
        seed_rows.unionByName(degree_rows).groupBy(NODE).agg(*agg_exprs), "hosts"
    )
    n_transitions = nodes.agg(F.sum("degree")).first()[0] or 0
    n_partitions = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        n_transitions // LINKS_PER_TASK,
    )
    n_shards = ceil(col("degree") / links_per_shard)

    # Shard the edges of high-degree hosts. Cached shards keep their partitioning, so only scores are shuffled.
    sharded = skew_join_lookup(transitions, nodes, NODE).groupBy(
        *NODE, pmod(xxhash64("target"), n_shards).alias("shard")
    )
    shards = stored(
        sharded.agg(collect_list("target").alias("targets")), "link-shards"
    ).repartition(n_partitions, *SHARD)
    scores = nodes
    with cached(shards):
        for remaining in reversed(range(iterations if n_transitions else 0)):
            outgoing_scores = scores.filter(
                (col("degree") > 0) & (col("score") > 0)
            ).select(
                *NODE,
                explode(sequence(lit(0), n_shards - 1)).alias("shard"),
                (damping * col("score") / col("degree")).alias("score"),
            )
            # Force a sort-merge join, or small score tables would be broadcast every iteration and accumulate in memory.
            joined = shards.join(outgoing_scores.hint("merge"), SHARD)
            contributions = joined.select(
                "trusted", explode("targets").alias("host"), "score"
            )
            by_node = contributions.unionByName(
                nodes, allowMissingColumns=True
            ).groupBy(NODE)
            scores = by_node.agg(
                F.sum("score").alias("score"), F.sum("degree").alias("degree")
            )
            if remaining % ITERATIONS_PER_CHECKPOINT == 0:
                scores = checkpointed(scores)

    score_filters = {"trust": col("trusted"), "distrust": ~col("trusted")}
    return scores.groupBy("host").agg(
        *(
            F.sum(when(condition, col("score")).otherwise(0.0)).alias(name)
            for name, condition in score_filters.items()
        )
    )
