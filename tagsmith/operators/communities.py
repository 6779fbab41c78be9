"""Dividing a weighted graph into communities by modularity.

Every node starts alone.  Nodes move to the neighbouring group where they fit best,
half of them at a time.  Then each group becomes one node of a smaller graph, whose
nodes move in the same way, until no union helps any more.  At last the single nodes
move once more.  Groups that a move left in pieces are split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagsmith.operators.graph import connected_components
from tagsmith.session import cut_lineage

MOVES = 16
LEAST = 1e-12  # gains below are rounding


def _groups(members: DataFrame, prefix: str) -> DataFrame:
    return members.groupBy(F.col("community").alias(prefix)).agg(F.sum("degree").alias(f"{prefix}_degree"))


def move_nodes(links: DataFrame, members: DataFrame, total: float, turn: int) -> DataFrame:
    """``members`` after half of the nodes moved to the group they fit best; ``unsettled``
    are all that fit better elsewhere."""
    near = (links.join(members.select(F.col("node").alias("dst"), "community"), "dst")
            .select("src", "src_degree", "community", "weight", F.lit(False).alias("here")))
    own = members.select(F.col("node").alias("src"), F.col("degree").alias("src_degree"), "community",
                         F.lit(0.0).alias("weight"), F.lit(True).alias("here"))
    rest = F.col("community_degree") - F.when(F.col("here"), F.col("degree")).otherwise(0)
    fit = F.col("weight") - F.col("degree") * rest / (2 * total)
    best = (near.unionByName(own).groupBy("src", "community")
            .agg(F.sum("weight").alias("weight"), F.max("src_degree").alias("degree"), F.max("here").alias("here"))
            .join(_groups(members, "community"), "community").groupBy(F.col("src").alias("node"))
            .agg(F.max(F.struct(fit.alias("fit"), "community")).alias("best"), F.max("degree").alias("degree"),
                 F.max(F.when(F.col("here"), F.struct(fit.alias("fit"), "community"))).alias("now")))
    unsettled = ((F.col("best.fit") > F.col("now.fit") + LEAST * total)
                 & (F.col("best.community") != F.col("now.community")))
    moves = unsettled & (F.xxhash64("node", F.lit(turn)) % 2 == 0)
    return best.select("node", F.when(moves, F.col("best.community")).otherwise(F.col("now.community")).alias("community"),
                       "degree", unsettled.alias("unsettled"))


def settle(links: DataFrame, members: DataFrame, total: float) -> DataFrame:
    """``members`` after ``MOVES`` rounds of moves, or as soon as all nodes fit best where they are."""
    links = cut_lineage(links.join(members.select(F.col("node").alias("src"), F.col("degree").alias("src_degree")), "src"))
    for turn in range(MOVES):
        members = cut_lineage(move_nodes(links, members, total, turn))
        if members.where("unsettled").isEmpty():
            break
    return members.drop("unsettled")


def _between(links: DataFrame, members: DataFrame) -> DataFrame:
    """``links`` with the groups a and b of their ends."""
    ends = [members.select(F.col("node").alias(c), F.col("community").alias(g)) for c, g in (("src", "a"), ("dst", "b"))]
    return links.join(ends[0], "src").join(ends[1], "dst")


def communities(edges: DataFrame) -> DataFrame:
    """node, community (its smallest node) and size for undirected ``edges`` (src, dst,
    weight), each given once."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    links = cut_lineage(both.select("src", "dst", F.col("weight").cast("double").alias("weight")))
    members = cut_lineage(links.groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("degree"))
                          .withColumn("community", F.col("node")))
    total = (members.agg(F.sum("degree")).first()[0] or 0) / 2
    nodes, n_nodes, near = members, members.count(), links  # of the graph of groups
    while n_nodes:
        moved = settle(near, nodes, total)
        near = cut_lineage(_between(near, moved).where("a <> b").groupBy(F.col("a").alias("src"), F.col("b").alias("dst"))
                           .agg(F.sum("weight").alias("weight")))
        joined = moved.select(F.col("node").alias("community"), F.col("community").alias("group"))
        members = cut_lineage(members.join(joined, "community").select("node", F.col("group").alias("community"), "degree"))
        nodes = cut_lineage(_groups(members, "node").select("node", F.col("node").alias("community"),
                                                            F.col("node_degree").alias("degree")))
        before, n_nodes = n_nodes, nodes.count()
        if n_nodes == before:
            break
    if n_nodes:
        members = settle(links, members, total)

    inside = _between(links, members).where("a = b AND src < dst").select("src", "dst")
    whole = members.select("node").join(connected_components(inside), "node", "left").select(
        "node", F.coalesce("component", "node").alias("community"))
    sizes = whole.groupBy("community").agg(F.count("*").alias("size"))
    return whole.join(sizes, "community").select("node", "community", "size")
