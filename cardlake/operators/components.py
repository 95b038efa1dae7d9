"""Connected components of an edge list, as iterated DataFrame joins.

Every node carries a label, a node id of its own component. In each round a whole
group of nodes with one label takes the smallest label that any of its members has
next to it, and then every node jumps, twice, to the label of its label. Moving
groups instead of single nodes, and jumping, settles even a long chain in a number of
rounds that grows with the logarithm of its length, in whatever order its ids come.

Only edges between different labels are kept from round to round, so the edge list
shrinks quickly; the work is done when none is left. Each round is checkpointed to the
shared folder, so that a lost executor's part is recomputed from the last round.

Edges are never expanded into all pairs: callers link each member of a group to
one representative (a star), which keeps the edge list linear in the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.session import ensure_checkpoint_dir


def star_edges(members: DataFrame, node: str, key: str) -> DataFrame:
    """Edges (src, dst) linking every node sharing a non-NULL ``key`` value to the
    smallest node with that value."""
    rows = members.where(F.col(key).isNotNull()).select(F.col(node).alias("src"), F.col(key).alias("_k"))
    roots = rows.groupBy("_k").agg(F.min("src").alias("dst"))
    return rows.join(roots, "_k").where(F.col("src") != F.col("dst")).select("src", "dst")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node on an edge; component = smallest node id."""
    ensure_checkpoint_dir(edges.sparkSession)
    ends = F.array(F.struct(F.col("src").alias("a"), F.col("dst").alias("b")),
                   F.struct(F.col("dst").alias("a"), F.col("src").alias("b")))
    open_edges = edges.select(F.explode(ends).alias("e")).select("e.a", "e.b").distinct().checkpoint()
    labels = open_edges.select(F.col("a").alias("node"), F.col("a").alias("label")).distinct().checkpoint()
    open_edges = open_edges.where("a != b")
    while not open_edges.isEmpty():
        lowest = open_edges.groupBy("a").agg(F.min("b").alias("b"))
        moved = (labels.withColumnRenamed("label", "old").join(lowest, F.col("old") == F.col("a"), "left")
                 .select("node", "old", F.least("old", "b").alias("label")))
        labels = jump(jump(moved)).checkpoint()
        renamed = labels.select("old", "label").distinct()
        open_edges = (open_edges
                      .join(renamed.toDF("a", "new_a"), "a").join(renamed.toDF("b", "new_b"), "b")
                      .where("new_a != new_b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
                      .distinct().checkpoint())
        labels = labels.select("node", "label")
    return labels.withColumnRenamed("label", "component")


def jump(labels: DataFrame) -> DataFrame:
    """Every node takes the label of its label."""
    target = labels.select(F.col("node").alias("_node"), F.col("label").alias("_label"))
    return (labels.join(target, F.col("label") == F.col("_node"))
            .select("node", "old", F.least("label", "_label").alias("label")))
