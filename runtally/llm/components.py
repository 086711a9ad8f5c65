"""Connected components of a graph held in a DataFrame.

Alternates two steps until nothing changes: every node hands its smallest
neighbour to its larger ones, then to its smaller ones. Both keep the number of
edges at or below what it was, so a star with millions of leaves stays a list of
edges; its smallest neighbour is found by a partial aggregate and handed out by
a join that adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runtally.llm.shared import stored


def _hand_out_smallest(neighbours: DataFrame, targets: DataFrame) -> DataFrame:
    """Edges from every target's node to the smallest of its hub and the hub's neighbours."""
    smallest = (neighbours.groupBy("hub").agg(F.min("node").alias("low"))
                .select("hub", F.least("hub", "low").alias("low")))
    return (targets.join(smallest, "hub").where(F.col("node") != F.col("low"))
            .select(F.col("node").alias("src"), F.col("low").alias("dst")).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``component``: each node of an edge with the smallest node it can reach.

    ``edges`` has two columns of one sortable type; directions, repeats, loops and
    edges with a null end don't matter. A node that only links to itself is left
    out, as is one in no edge.
    """
    a, b = edges.columns
    now = (edges.select(F.greatest(a, b).alias("src"), F.least(a, b).alias("dst"))
           .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct())
    now, before = stored(now, "edges"), None
    while True:
        down = now.select(F.col("src").alias("hub"), F.col("dst").alias("node"))
        up = now.select(F.col("dst").alias("hub"), F.col("src").alias("node"))
        now = stored(_hand_out_smallest(down.unionAll(up), up), "edges")
        down = now.select(F.col("src").alias("hub"), F.col("dst").alias("node"))
        itself = now.select(F.col("src").alias("hub"), F.col("src").alias("node"))
        now = stored(_hand_out_smallest(down, down.unionAll(itself)), "edges")
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if state == before:
            break
        before = state
    roots = now.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return now.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionAll(roots)
