"""Graph and similarity analytics over tags.

* ``similar_tags``: cosine similarity of tags' keyword profiles, top 5 per
  tag.  Every pair of tags sharing one common keyword is a candidate, so
  the pair space is quadratic in the tag vocabulary.  Instead of a
  self-join on keyword (which would put every tag pair of a common keyword
  into one task), tags are hashed into blocks and each block pair is scored
  in one ``applyInPandas`` task with a matrix product; each task returns
  only its top 5 per tag, and a final ranking picks the overall top 5.
  Blocks are bounded by their tags and by their profile rows, so a task's
  memory doesn't grow with the data.
* ``connected_components`` (and ``tag_components`` by it): trees of pointers to
  smaller nodes, joined and shortened every round while the edges between them
  fall together; checkpointed to the shared checkpoint folder to cut lineage.
* ``tag_pagerank``: power iteration of the weighted random walk, with
  periodic checkpoints and a convergence test every few rounds.
"""

from __future__ import annotations

import math
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagsmith.session import cut_lineage

SIMILAR_SCHEMA = "tag string, other string, similarity double, key double"
BLOCK_PROFILE_ROWS = 1_000_000  # two such blocks and their copies in pandas take some hundred MB


def _block_top_k(k: int):
    """The per-block-pair scorer handed to applyInPandas.

    Everything it needs is defined inside it, so the function travels to the
    Python workers by value and does not depend on this package being
    installed there.
    """
    def top_rows(row_tags, col_tags, sims):
        rows, cols = np.nonzero(sims > 0)
        frame = pd.DataFrame({"tag": row_tags[rows], "other": col_tags[cols],
                              "similarity": sims[rows, cols]})
        frame = frame[frame["tag"] != frame["other"]]
        # Ties, but for the last bits that the order of summing leaves open.
        part, power = np.frexp(frame["similarity"].to_numpy())
        frame["key"] = np.ldexp(np.round(part * 2.0 ** 40) / 2.0 ** 40, power)
        frame = frame.sort_values(["tag", "key", "other"], ascending=[True, False, True])
        return frame.groupby("tag", sort=False).head(k)[["tag", "other", "similarity", "key"]]

    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        left = pdf[pdf["side"] == "L"]
        right = pdf[pdf["side"] == "R"]
        same_block = bool((pdf["b1"] == pdf["b2"]).iloc[0])
        l_tags = np.sort(left["tag"].unique())
        r_tags = np.sort(right["tag"].unique())
        shared = np.intersect1d(left["keyword"].unique(), right["keyword"].unique())
        if len(l_tags) == 0 or len(r_tags) == 0 or len(shared) == 0:
            return pd.DataFrame({"tag": [], "other": [], "similarity": [], "key": []})
        kw_index = pd.Index(shared)
        sims = np.zeros((len(l_tags), len(r_tags)))
        li = pd.Index(l_tags)
        ri = pd.Index(r_tags)
        lp = left[left["keyword"].isin(shared)]
        rp = right[right["keyword"].isin(shared)]
        # Dense product over keyword chunks: memory stays |L| x chunk + |R| x chunk.
        chunk = 4096
        for start in range(0, len(shared), chunk):
            kws = kw_index[start:start + chunk]
            lc = lp[lp["keyword"].isin(kws)]
            rc = rp[rp["keyword"].isin(kws)]
            xl = np.zeros((len(l_tags), len(kws)))
            xr = np.zeros((len(r_tags), len(kws)))
            xl[li.get_indexer(lc["tag"]), kws.get_indexer(lc["keyword"])] = lc["w"].to_numpy()
            xr[ri.get_indexer(rc["tag"]), kws.get_indexer(rc["keyword"])] = rc["w"].to_numpy()
            sims += xl @ xr.T
        out = [top_rows(l_tags, r_tags, sims)]
        if not same_block:
            out.append(top_rows(r_tags, l_tags, sims.T))
        return pd.concat(out, ignore_index=True)
    return score


def similar_tags(counts: DataFrame, k: int = 5, block_size: int | None = None,
                 block_rows: int = BLOCK_PROFILE_ROWS) -> DataFrame:
    """For each tag, the k tags with the most similar keyword profile
    (cosine > 0; ties by tag), with rank.  The empty tag is left out.

    Each profile row is sent to one task per block it meets (the number of
    blocks plus one), and each task holds a block-by-block score matrix.
    By default blocks hold about 1/32 of the tags, between 512 and 4096, so
    the replication stays near 33 while a task's matrix stays under about
    130 MB.  Where profiles are long there are more blocks, of ``block_rows``
    profile rows on average.
    """
    prof = counts.where(F.col("tag") != "").select("tag", "keyword", "cnt")
    norms = prof.groupBy("tag").agg(F.sqrt(F.sum(F.col("cnt").cast("double") ** 2)).alias("norm"),
                                    F.count(F.lit(1)).alias("n_rows"))
    n_tags, n_rows = norms.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_rows"), F.lit(0))).first()
    if block_size is None:
        block_size = min(4096, max(512, math.ceil(n_tags / 32)))
    blocks = max(1, math.ceil(n_tags / block_size), math.ceil(n_rows / block_rows))
    w = (prof.join(norms, "tag")
         .select("tag", "keyword", (F.col("cnt") / F.col("norm")).alias("w"),
                 F.pmod(F.xxhash64("tag"), F.lit(blocks)).cast("int").alias("blk")))
    left = w.select(F.col("blk").alias("b1"),
                    F.explode(F.sequence(F.col("blk"), F.lit(blocks - 1))).alias("b2"),
                    F.lit("L").alias("side"), "tag", "keyword", "w")
    right = w.select(F.explode(F.sequence(F.lit(0), F.col("blk"))).alias("b1"),
                     F.col("blk").alias("b2"), F.lit("R").alias("side"), "tag", "keyword", "w")
    candidates = (left.unionByName(right).groupBy("b1", "b2")
                  .applyInPandas(_block_top_k(k), SIMILAR_SCHEMA))
    order = Window.partitionBy("tag").orderBy(F.desc("key"), F.asc("other"))
    return (candidates.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k).select("tag", "rank", "other", "similarity"))


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (the smallest node reachable) of every node that has
    an edge; ``edges`` are undirected pairs (src, dst) of any ordered type.

    Nodes form trees that point to smaller nodes.  Each round, the root of a
    tree joins the smallest neighbour of its tree, pointers are shortened by
    half, and edges are moved up to the nodes pointed to, where most of them
    fall together or vanish.  It ends when no edge is left and every node points
    to its root.  Neighbours are reduced to their minimum before they are
    shuffled, so a node may have any number.  The trees grow with the data, so
    joins ask for a merge: a broadcast would be built in the driver's memory.
    """
    edges = cut_lineage(edges.select("src", "dst")
                        .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))))
    trees = edges.select(F.col("src").alias("node")).distinct().withColumn("parent", F.col("node"))
    while True:
        nearest = edges.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("near"))
        is_root = F.col("parent") == F.col("node")
        trees = cut_lineage(trees.join(nearest.hint("merge"), "node", "left").select(
            "node", F.when(is_root, F.least("node", "near")).otherwise(F.col("parent")).alias("parent")))
        above = trees.select(F.col("node").alias("parent"), F.col("parent").alias("grand"))
        jumped = cut_lineage(trees.join(above.hint("merge"), "parent").select("node", "parent", "grand"))
        trees = jumped.select("node", F.col("grand").alias("parent"))
        up = edges.join(trees.select(F.col("node").alias("src"), F.col("parent").alias("a")).hint("merge"), "src")
        up = up.join(trees.select(F.col("node").alias("dst"), F.col("parent").alias("b")).hint("merge"), "dst")
        edges = cut_lineage(up.where(F.col("a") != F.col("b")).select(F.col("a").alias("src"), F.col("b").alias("dst"))
                            .distinct())
        if edges.isEmpty() and jumped.where(F.col("parent") != F.col("grand")).isEmpty():
            return trees.withColumnRenamed("parent", "component")


def tag_components(cooccurrence: DataFrame, min_shared: int = 2) -> DataFrame:
    """Connected tag families: every tag with an edge, the smallest tag of
    its component and the component's size."""
    parts = connected_components(cooccurrence.where(F.col("questions") >= min_shared)
                                 .select(F.col("tag_a").alias("src"), F.col("tag_b").alias("dst")))
    sizes = parts.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return parts.join(sizes, "component").select(F.col("node").alias("tag"), "component", "size")


def tag_pagerank(cooccurrence: DataFrame, damping: float = 0.85, tol: float = 1e-10,
                 check_every: int = 10) -> DataFrame:
    """Stationary probability of the weighted tag walk (ranks sum to 1).

    From a tag the walker follows a link with probability ``damping`` times
    the link's share of the tag's total weight, else jumps to a uniformly
    chosen tag.  Power iteration; every ``check_every`` rounds the ranks
    are checkpointed; it ends when no rank changes by more than ``tol`` times
    the mean rank.
    """
    links = (cooccurrence.select("tag_a", "tag_b", "questions")
             .select(F.col("tag_a").alias("src"), F.col("tag_b").alias("dst"),
                     F.col("questions").cast("double").alias("w"))
             .unionByName(cooccurrence.select(F.col("tag_b").alias("src"),
                                              F.col("tag_a").alias("dst"),
                                              F.col("questions").cast("double").alias("w"))))
    out_weight = links.groupBy("src").agg(F.sum("w").alias("total"))
    # Links and ranks are hash-partitioned alike on the tag, so each round's
    # join needs no shuffle; only the inflow aggregate moves data.
    width = int(cooccurrence.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = cut_lineage(links.join(out_weight, "src")
                        .select("src", "dst", (F.col("w") / F.col("total")).alias("p"))
                        .repartition(width, "src"))
    nodes = links.select(F.col("src").alias("tag")).distinct()
    n = nodes.count()
    ranks = cut_lineage(nodes.withColumn("rank", F.lit(1.0 / max(n, 1))).repartition(width, "tag"))
    jump = (1.0 - damping) / max(n, 1)
    checked = ranks
    for i in count(1):
        flow = (links.join(ranks.withColumnRenamed("tag", "src"), "src")
                .groupBy("dst").agg(F.sum(F.col("rank") * F.col("p")).alias("inflow")))
        ranks = flow.select(F.col("dst").alias("tag"),
                            (F.lit(jump) + F.lit(damping) * F.col("inflow")).alias("rank"))
        if i % check_every == 0:
            ranks = cut_lineage(ranks)
            delta = (ranks.join(checked.withColumnRenamed("rank", "old"), "tag")
                     .agg(F.max(F.abs(F.col("rank") - F.col("old")))).first()[0])
            checked = ranks
            if delta is None or delta <= tol / n:
                return ranks
