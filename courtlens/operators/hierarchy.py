"""Traverse parent-child hierarchies of any depth.

Both operators take one row per ``node`` with its ``parent``. Traversal stops at a null or unknown parent.
Each iteration doubles the distance covered (pointer jumping), so a depth of *d* takes about log2(*d*) joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, lit, struct, when

from courtlens.storage import snapshot


def find_root_paths(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``path``, an array from the root down to the node, and ``top_parent``.

    ``top_parent`` is the root's dangling parent reference, if any. Nodes that lead into a cycle have a null path.
    """
    paths = snapshot(
        edges.select(
            "node", "parent", array("node").alias("path"), lit(False).alias("ended")
        )
    )
    unresolved_count = None
    while True:
        parent_paths = paths.select(
            col("node").alias("parent"),
            struct("parent", "path", "ended").alias("above"),
        )
        extended = (
            paths.filter(~col("ended"))
            .join(parent_paths, "parent", "left")
            .select(
                "node",
                when(col("above").isNull(), col("parent"))
                .otherwise(col("above.parent"))
                .alias("parent"),
                concat(coalesce("above.path", array()), "path").alias("path"),
                coalesce("above.ended", lit(True)).alias("ended"),
            )
        )
        paths = snapshot(paths.filter("ended").unionByName(extended))
        # Each iteration resolves at least one remaining acyclic path, so no progress means the rest lead into cycles.
        previous_count = unresolved_count
        unresolved_count = paths.filter(~col("ended")).count()
        if unresolved_count in (0, previous_count):
            is_resolved = col("ended")
            return paths.select(
                "node",
                when(is_resolved, col("path")).alias("path"),
                when(is_resolved, col("parent")).alias("top_parent"),
            )


def find_ancestors(edges: DataFrame) -> DataFrame:
    """Return the transitive closure as distinct ``(node, ancestor)`` pairs, including each node paired with itself."""
    self_pairs = edges.select(
        "node", col("node").alias("ancestor"), lit(0).alias("distance")
    )
    parent_pairs = edges.select(
        "node", col("parent").alias("ancestor"), lit(1).alias("distance")
    )
    pairs = self_pairs.unionByName(
        parent_pairs.join(self_pairs, "ancestor", "left_semi")
    )
    max_distance = 1
    while True:
        # Each node has a single farthest known ancestor and inherits all of that ancestor's known ancestors.
        frontier = pairs.filter(col("distance") == max_distance).select(
            "node", col("ancestor").alias("via")
        )
        next_ancestors = pairs.select(
            col("node").alias("via"),
            "ancestor",
            (col("distance") + max_distance).alias("distance"),
        )
        extended = pairs.unionByName(frontier.join(next_ancestors, "via").drop("via"))
        pairs = snapshot(
            extended.groupBy("node", "ancestor").agg(
                F.min("distance").alias("distance")
            )
        )
        max_distance *= 2
        if pairs.filter(col("distance") == max_distance).isEmpty():
            return pairs.drop("distance")
