"""Web host reputation scores, propagated over the host link graph.

Trust is personalised PageRank from trusted hosts (Gyöngyi et al., "Combating Web Spam with TrustRank",
VLDB 2004). Distrust is propagated the same way from blocked hosts over reversed edges, so that it
reaches the hosts that link to them (Krishnan and Raj, "Web Spam Detection with Anti-Trust Rank", 2006).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from courtlens.llm.skew import skew_join
from courtlens.operators.frames import union_by_name
from courtlens.storage import snapshot

_SNAPSHOT_INTERVAL = 5


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for score propagation and host blocking.

    Scores are initialized to the seed weights. In each iteration, a host distributes a ``damping`` fraction
    of its score evenly over its edges. Propagation stops once no score changes by more than ``tolerance``,
    or after ``steps`` iterations.
    A host is blocked if its distrust is at least ``min_distrust`` and more than ``odds`` times its trust.
    ``edges_per_lane`` limits a host's edges per salt bucket in the join; it never changes the result.
    """

    damping: float = 0.85
    steps: int = 60
    tolerance: float = 1e-4
    min_distrust: float = 0.05
    odds: float = 2.0
    edges_per_lane: int = 100_000

    def blocks(self, trust: Column, distrust: Column) -> Column:
        """Return whether a host with these scores is blocked."""
        return (distrust >= self.min_distrust) & (distrust > self.odds * trust)


def compute_host_reputation(
    links: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` per ``host`` from links ``(source, target)`` and seeds ``(host, trust, distrust)``.

    Seed weights are not normalized to sum to 1, so thresholds are independent of graph size. Duplicate
    seeds for a host resolve to the maximum weights. Links are deduplicated, and self-loops and links with
    a null endpoint are dropped. Unreachable hosts score 0.
    """
    edges, nodes = _build_salted_graphs(links, config.edges_per_lane)
    seed_weights = seeds.groupBy("host").agg(
        *(F.max(name).cast("double").alias(name) for name in ("trust", "distrust"))
    )
    positive_seeds = seed_weights.unpivot("host", None, "channel", "weight").filter(
        col("weight") > 0
    )
    initial_scores = _sum_scores_by_node(
        positive_seeds.select(
            _node_key(col("channel"), "host").alias("node"),
            col("weight").alias("score"),
        ),
        nodes,
    )
    scores = _propagate_scores(snapshot(initial_scores), edges, config)

    def sum_channel_scores(channel: str) -> Column:
        # Round so that floating-point summation order cannot move a host across a threshold.
        score = when(col("node.channel") == channel, col("score")).otherwise(0.0)
        return F.round(F.sum(score), 10).alias(channel)

    return scores.groupBy("node.host").agg(
        sum_channel_scores("trust"), sum_channel_scores("distrust")
    )


def _propagate_scores(
    initial_scores: DataFrame, edges: DataFrame, config: PropagationConfig
) -> DataFrame:
    """Run power iteration, periodically snapshotting scores and checking convergence against the previous snapshot."""
    restart_scores = initial_scores.withColumn(
        "score", col("score") * (1 - config.damping)
    )

    def compute_contributions(scores: DataFrame) -> DataFrame:
        salted_scores = scores.select(
            "node", "score", explode(sequence(lit(0), col("lanes") - 1)).alias("lane")
        )
        contribution = config.damping * col("score") / col("degree")
        return edges.join(salted_scores, ["node", "lane"]).select(
            col("next").alias("node"), contribution.alias("score")
        )

    scores = initial_scores
    for remaining_steps in range(config.steps, 0, -_SNAPSHOT_INTERVAL):
        previous_scores = scores.select("node", col("score").alias("earlier"))
        for _ in range(min(remaining_steps, _SNAPSHOT_INTERVAL) - 1):
            scores = _sum_scores_by_node(restart_scores, compute_contributions(scores))
        scores = snapshot(
            _sum_scores_by_node(
                restart_scores, compute_contributions(scores), previous_scores
            )
        )
        if scores.filter(
            F.abs(col("score") - zeroifnull("earlier")) > config.tolerance
        ).isEmpty():
            break
    return scores


def _sum_scores_by_node(*dfs: DataFrame) -> DataFrame:
    """Sum ``score`` by ``node``, keeping the other columns, which must have at most one non-null value per node."""
    combined = union_by_name(dfs)
    passthrough_columns = (
        F.max(name).alias(name) for name in combined.drop("node", "score").columns
    )
    return combined.groupBy("node").agg(
        zeroifnull(F.sum("score")).alias("score"), *passthrough_columns
    )


def _build_salted_graphs(
    links: DataFrame, edges_per_bucket: int
) -> tuple[DataFrame, DataFrame]:
    """Return the salted edges (forward for trust, reversed for distrust) and each node's number of salt buckets."""

    def build_edge(channel: str, src: str, dst: str) -> Column:
        return struct(
            _node_key(lit(channel), src).alias("node"),
            _node_key(lit(channel), dst).alias("next"),
        )

    distinct_links = snapshot(
        links.select("source", "target")
        .filter(col("source") != col("target"))
        .distinct()
    )
    edges = distinct_links.select(
        inline(
            array(
                build_edge("trust", "source", "target"),
                build_edge("distrust", "target", "source"),
            )
        )
    )
    degree = count("*")
    nodes = snapshot(
        edges.groupBy("node").agg(
            degree.alias("n_rows"), ceil(degree / edges_per_bucket).alias("lanes")
        )
    )
    salt = pmod(xxhash64("next"), col("lanes")).alias("lane")
    salted_edges = skew_join(edges, nodes, "node").select(
        "node", salt, "next", col("n_rows").alias("degree")
    )
    return snapshot(salted_edges), nodes.select("node", "lanes")


def _node_key(channel: Column, host_column: str) -> Column:
    return struct(channel.alias("channel"), col(host_column).alias("host"))
