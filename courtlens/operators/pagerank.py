"""Weighted PageRank over many independent graphs.

Random jumps and dangling nodes both teleport uniformly to any node in the graph. Ranks are therefore
proportional to the expected visit counts of random walks that start once at every node and terminate
instead of teleporting. These counts are accumulated iteratively. Once no node gains more than
``tolerance`` in an iteration, every total is within that *relative* error of its limit.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from courtlens.operators.frames import join_summary, union_by_name
from courtlens.storage import snapshot

# Iterations in the same query plan reuse a single shuffle or broadcast of the edges.
_ITERATIONS_PER_PLAN = 12


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Return the ``rank`` of each ``graph`` and ``node``. Ranks sum to 1 within each graph.

    ``edges`` has one row per ``graph``, ``source`` and ``node``, with a ``weight``. A null source declares
    the node without adding an edge. Every source must also appear as a node.

    Each iteration shuffles only per-node partial sums. Converged graphs are excluded from further iterations.
    """
    nodes = edges.select("graph", "node").distinct()
    transitions = snapshot(_build_transitions(edges, nodes, damping))
    state = nodes.withColumns({"gain": lit(1.0), "visits": lit(1.0)})
    converged_states = []
    while True:
        for _ in range(_ITERATIONS_PER_PLAN):
            state = _run_iteration(state, transitions)
        state = snapshot(state)
        unconverged_graphs = (
            state.filter(col("gain") > tolerance).select("graph").distinct()
        )
        if unconverged_graphs.isEmpty():
            break
        converged_states.append(state.join(unconverged_graphs, "graph", "left_anti"))
        state = state.join(unconverged_graphs, "graph", "left_semi")

    final_state = union_by_name([*converged_states, state])
    totals = final_state.groupBy("graph").agg(F.sum("visits").alias("total"))
    rank = col("visits") / col("total")
    return join_summary(final_state, totals, "graph").select(
        "graph", "node", rank.alias("rank")
    )


def _build_transitions(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Build the transition table, where ``share`` is the fraction of a ``node``'s gain sent to ``target``.

    Each node also gets a self-loop with ``keeps`` set to 1, which carries its accumulated visits forward.
    """
    non_null_edges = edges.filter(col("source").isNotNull())
    out_weights = non_null_edges.groupBy("graph", "source").agg(
        F.sum("weight").alias("leaving")
    )
    share = (damping * col("weight") / col("leaving")).alias("share")
    transitions = join_summary(non_null_edges, out_weights, ["graph", "source"]).select(
        "graph",
        col("source").alias("node"),
        col("node").alias("target"),
        share,
        lit(0.0).alias("keeps"),
    )
    return transitions.unionByName(
        nodes.withColumns({"target": col("node"), "share": lit(0.0), "keeps": lit(1.0)})
    )


def _run_iteration(state: DataFrame, transitions: DataFrame) -> DataFrame:
    gain = F.sum(col("share") * col("gain"))
    return (
        state.join(transitions, ["graph", "node"])
        .groupBy("graph", col("target").alias("node"))
        .agg(
            gain.alias("gain"),
            (gain + F.sum(col("keeps") * col("visits"))).alias("visits"),
        )
    )
