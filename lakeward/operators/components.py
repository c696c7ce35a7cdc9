"""Connected components of a large graph by repeated contraction.

Links come as (node, group) memberships, e.g. customers sharing an email.
Each group is turned into a star around its smallest member, so a group of
size n gives n - 1 edges, never n^2 pairs. In every round each node joins the
neighbour that comes first in that round's random order, and edges are
rewritten between the joined nodes. Loops and repeats drop out, so the graph
shrinks by a constant factor a round, long chains included, until no edge is
left. Each round is stored, so that plans do not grow with the rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.session import stored


def star_edges(memberships: DataFrame, node: str = "node", group: str = "group") -> DataFrame:
    """Edges (src, dst) linking every member of a group to the group's smallest member."""
    m = memberships.select(F.col(node).alias("node"), F.col(group).alias("group")).where(
        F.col("group").isNotNull()
    ).distinct()
    hub = m.groupBy("group").agg(F.min("node").alias("hub"))
    return m.join(hub, "group").where(F.col("node") != F.col("hub")).select(
        F.col("node").alias("src"), F.col("hub").alias("dst")
    ).distinct()


def linked_components(edges: DataFrame) -> DataFrame:
    """Smallest node of its component for every node that has an edge to another: (node, label)."""
    edges = stored(edges.select("src", "dst").where("src != dst").distinct(), "edges")
    joined: list[DataFrame] = []
    while not edges.isEmpty():
        seed = F.lit(len(joined))

        def rank(node: str, seed: Column = seed) -> Column:
            return F.struct(F.xxhash64(seed, node).alias("h"), F.col(node).alias("node"))

        both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        first = both.groupBy("src").agg(F.min(rank("dst")).alias("first"))
        to = stored(first.select(F.col("src").alias("node"), F.least("first", rank("src"))["node"].alias("to")), "joined")
        ends = edges.join(to.select(F.col("node").alias("src"), F.col("to").alias("s")), "src").join(
            to.select(F.col("node").alias("dst"), F.col("to").alias("d")), "dst"
        )
        # One direction per pair lets repeats drop out.
        edges = stored(ends.where("s != d").select(F.least("s", "d").alias("src"), F.greatest("s", "d").alias("dst")).distinct(), "edges")
        joined.append(to)
    if not joined:
        return edges.select(F.col("src").alias("node"), F.col("dst").alias("label"))
    # From the last round back: a node's root is the root of what it joined.
    root = joined[-1]
    for to in reversed(joined[:-1]):
        later = root.select(F.col("node").alias("to"), F.col("to").alias("root"))
        root = to.join(later, "to", "left").select("node", F.coalesce("root", "to").alias("to"))
    root = stored(root, "roots")
    smallest = root.groupBy("to").agg(F.min("node").alias("label"))
    return root.join(smallest, "to").select("node", "label")


def components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its connected component: (node, label)."""
    linked = linked_components(edges)
    return nodes.select("node").distinct().join(linked, "node", "left").select("node", F.coalesce("label", "node").alias("label"))
