"""Mixing sources to target weights by entropy balancing.

Among all rates from 0 to 3 at which documents could be repeated, the balanced
ones are those closest to 1 (in relative entropy) that give each source its
target of words.  They have the form ``min(3, exp(tilt * size))`` with one tilt
for each source, the solution of a convex dual problem: a source that has to grow
repeats its long documents first, one that has to shrink keeps its short ones.
Newton steps find the tilts; each is one aggregation over the sources' sizes.

Rates become whole copies by a fixed random number per document.  In a random
part of each source, about 4,096 documents, the copies are chosen one after
another, longest first, so that the source's total meets its target.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagsmith.session import cut_lineage

MOST_COPIES = 3
WEIGHTS = (1, 2, 3)
ADJUSTED = 4096
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Adds ``target`` to (source, source_size, ...): all words shared by the
    weights, which repeat over the sources in code point order, null last.  A
    target stops at three times its source; the others share the excess.

    With sources in the order in which they reach their limit, the share of one
    weight is what the sources before leave, over the weights from there on.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    ranked = sources.withColumn("weight", weight.cast("double")).withColumn(
        "limit", F.lit(float(MOST_COPIES)) * F.col("source_size"))
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "weight", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    share = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    ranked = ranked.withColumn("share", share).withColumn("at", F.row_number().over(filling))
    level = F.min(F.when(F.col("share") * F.col("weight") <= F.col("limit"), F.struct("at", "share"))).over(everything)
    return (ranked.withColumn("target", F.least("limit", F.col("weight") * level["share"]))
            .drop("weight", "limit", "share", "at"))


def rate_of(size: Column, tilt: Column) -> Column:
    """The balanced rate of a document."""
    return F.when(tilt * size >= math.log(MOST_COPIES), F.lit(float(MOST_COPIES))).otherwise(F.exp(tilt * size))


def balance(sizes: DataFrame, sources: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """The sources with their ``tilt``, 0 for those without words.

    ``sizes``: source, size and n, the number of documents of that size.
    ``sources``: source, source_size, shortest (the smallest size above 0), target, ...

    The words taken grow with the tilt, and Newton steps solve log(taken) =
    log(target).  The limit of copies bends this curve, so each source also keeps
    bounds on its tilt; a step that leaves them goes to their middle instead.
    """
    most = math.log(MOST_COPIES) / F.col("shortest")  # every document is at the limit
    full = F.col("target") >= MOST_COPIES * (1 - 1e-12) * F.col("source_size")
    known = cut_lineage(sources.withColumns({
        "tilt": F.when(full & (F.col("source_size") > 0), most).otherwise(F.lit(0.0)),
        "low": F.lit(None).cast("double"), "high": most}))
    words = F.col("n") * F.col("size") * rate_of(F.col("size"), F.col("tilt"))
    free = F.col("tilt") * F.col("size") < math.log(MOST_COPIES)
    middle = F.when(F.col("low") > 0, F.sqrt(F.col("low") * F.col("high"))).otherwise(
        (F.col("low") + F.col("high")) / 2)
    while True:
        sums = (sizes.where("size > 0").withColumnRenamed("source", "s")
                .join(known.select("source", "tilt"), F.col("s").eqNullSafe(F.col("source"))).groupBy("s")
                .agg(F.sum(words).alias("taken"), F.sum(F.when(free, words * F.col("size"))).alias("slope")))
        miss = F.log(F.col("target") / F.col("taken"))
        moved = cut_lineage(
            known.join(sums, F.col("source").eqNullSafe(F.col("s")), "left")
            .withColumns({"low": F.when(miss > 0, F.col("tilt")).otherwise(F.col("low")),
                          "high": F.when(miss < 0, F.col("tilt")).otherwise(F.col("high")),
                          "step": F.col("tilt") + F.try_divide(miss * F.col("taken"), F.col("slope")),
                          "done": F.coalesce(F.abs(miss) <= tolerance, F.lit(True))})
            .withColumn("tilt", F.when((F.col("step") < F.col("high"))
                                       & (F.col("low").isNull() | (F.col("step") > F.col("low"))), F.col("step"))
                        .when(F.col("done"), F.col("tilt")).otherwise(middle))
            .select(*known.columns, "done"))
        known = moved.drop("done")
        if moved.where(~F.col("done")).isEmpty():
            return known.drop("low", "high")


def _choose_copies(rows: pd.DataFrame) -> pd.DataFrame:
    """Copies of a source's adjusted documents: each makes up for what those
    before it took too much or too little."""
    rows = rows.sort_values(["size", "doc_id"], ascending=[False, True])
    owed = rows["owed"].iloc[0] - float((rows["rate"] * rows["size"]).sum())
    copies = []
    for size, rate in zip(rows["size"].tolist(), rows["rate"].tolist(), strict=True):
        owed += rate * size
        copies.append(min(MOST_COPIES, max(0, round(owed / size))) if size else round(rate))
        owed -= copies[-1] * size
    return rows[["doc_id", "size", "source_size", "target"]].assign(copies=np.array(copies, np.int64))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Per row: doc_id, size (words), source_size, target (the source's words in
    the mix) and copies, 0 to 3, how often the mix takes the document.

    A null text has no words; a null source is a source; documents without
    words are taken once and change no total.  The same
    documents get the same copies in every run.
    """
    rows = cut_lineage(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    sizes = cut_lineage(rows.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")))
    sources = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"),
                                          F.sum("n").alias("n_docs"),
                                          F.min(F.when(F.col("size") > 0, F.col("size"))).alias("shortest"))
    known = balance(sizes, source_targets(sources, weights)).withColumnRenamed("source", "s")

    def number(seed: int) -> Column:
        return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)

    rated = (rows.join(known, F.col("source").eqNullSafe(F.col("s")))
             .withColumn("rate", F.round(rate_of(F.col("size"), F.col("tilt")), 9))
             .withColumn("adjusted", number(1) * F.col("n_docs") < ADJUSTED))
    fixed = (rated.where(~F.col("adjusted"))
             .withColumn("copies", F.least(F.lit(MOST_COPIES), F.floor(F.col("rate") + number(2)))))
    taken = fixed.groupBy(F.col("s").alias("t")).agg(F.sum(F.col("copies") * F.col("size")).alias("taken"))
    adjusted = (rated.where("adjusted").join(taken, F.col("s").eqNullSafe(F.col("t")), "left")
                .withColumn("owed", F.col("target") - F.coalesce("taken", F.lit(0)))
                .select("s", "doc_id", "size", "source_size", "target", "rate", "owed")
                .groupBy("s").applyInPandas(
                    _choose_copies, "doc_id long, size long, source_size long, target double, copies long"))
    return fixed.select(adjusted.columns).unionByName(adjusted)
