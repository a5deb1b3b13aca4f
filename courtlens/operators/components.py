"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from courtlens.storage import snapshot


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its ``component``, identified by a member node.

    Each iteration maps every node to the minimum among itself and its neighbours under a new random
    ordering. The graph shrinks by a constant factor regardless of topology, so even a long chain converges
    in a logarithmic number of iterations, each cheaper than the last.
    """
    mappings = []
    while not mappings or not edges.isEmpty():
        representatives = snapshot(_choose_representatives(edges, seed=len(mappings)))
        mappings.append(representatives)
        edges = snapshot(_contract_edges(edges, representatives))

    labels = mappings.pop()
    for representatives in reversed(mappings):
        final_labels = labels.select(
            col("node").alias("component"), col("component").alias("final")
        )
        labels = representatives.join(final_labels, "component", "left").select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(xxhash64(lit(seed), endpoint).alias("order"), col(endpoint).alias("id"))
        for endpoint in ("a", "b")
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("component"))


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        joined = edges.join(
            representatives.withColumnRenamed("node", endpoint), endpoint
        )
        edges = joined.withColumn(endpoint, col("component")).drop("component")
    without_self_loops = edges.filter(col("a") != col("b"))
    return without_self_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()
