"""Users' edits to suggested tags.

An edit removes tags and types new ones.  Applying a request's edits is a
left fold over its edits in time order, written with Spark's higher-order
``aggregate`` so it runs inside the JVM on the collected edits of one
request (a handful per request, never a large group).

One edit, applied to a tag list:
  1. drop every tag equal to an item of ``removed``;
  2. split each item of ``added`` at commas and append, in order, every
     piece that is not empty or white space and not already in the list.
Comparison is exact: no trimming, no case folding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _empty() -> Column:
    return F.array().cast("array<string>")


def _apply_edit(tags: Column, edit: Column) -> Column:
    removed = F.coalesce(edit["removed"], _empty())
    kept = F.filter(tags, lambda t: ~F.coalesce(F.array_contains(removed, t), F.lit(False)))
    pieces = F.flatten(F.transform(F.coalesce(edit["added"], _empty()),
                                   lambda a: F.coalesce(F.split(a, ",", -1), _empty())))
    usable = F.filter(pieces, lambda p: ~F.regexp(p, F.lit(r"(?U)^\s*$")))
    return F.aggregate(usable, kept, lambda acc, p: F.when(
        F.coalesce(F.array_contains(acc, p), F.lit(False)), acc)
        .otherwise(F.concat(acc, F.array(p))))


def apply_edits(start: Column, edits: Column) -> Column:
    """Fold an array of edits (struct with removed, added), already in
    order, over a starting tag list."""
    return F.aggregate(edits, F.coalesce(start, _empty()), _apply_edit)


def unique_edits(tag_edits: DataFrame) -> DataFrame:
    """Edits with exact copies collapsed (one row per edit_id)."""
    return tag_edits.dropDuplicates(["edit_id"])


def ordered_edits(edits: DataFrame) -> DataFrame:
    """request_id, the request's edits in (edited_at, edit_id) order, their
    count and the time of the last one."""
    e = F.struct("edited_at", "edit_id", "removed", "added")
    return (edits.groupBy("request_id")
            .agg(F.sort_array(F.collect_list(e)).alias("edits"),
                 F.count(F.lit(1)).alias("n_edits"), F.max("edited_at").alias("last_edited_at")))


def apply_tag_edits(suggestions: DataFrame, tag_edits: DataFrame) -> DataFrame:
    """Final tags of every suggested request that users edited.

    ``suggestions`` holds request_id and tags (the recommended list); edits
    of requests without a suggestion are ignored.
    """
    grouped = ordered_edits(unique_edits(tag_edits))
    joined = grouped.join(suggestions, "request_id")
    return joined.select("request_id", apply_edits(F.col("tags"), F.col("edits")).alias("tags"),
                         F.col("n_edits").alias("edits"))


def counts_with_feedback(counts: DataFrame, tokens: DataFrame, final: DataFrame) -> DataFrame:
    """The keyword-tag counts with each edited request as one more example.

    ``tokens`` holds the requests' keyword occurrences, ``final`` the tags that
    users left on them.  history_cnt and edit_cnt tell the two parts of cnt.
    """
    examples = final.select("request_id", F.explode("tags").alias("tag")).distinct()
    learned = (tokens.select("request_id", "keyword").join(examples, "request_id").groupBy("keyword", "tag")
               .agg(F.count(F.lit(1)).alias("edit_cnt")))
    both = (counts.select("keyword", "tag", F.col("cnt").alias("history_cnt"), F.lit(0).cast("bigint").alias("edit_cnt"))
            .unionByName(learned.withColumn("history_cnt", F.lit(0).cast("bigint"))))
    return (both.groupBy("keyword", "tag")
            .agg(F.sum("history_cnt").alias("history_cnt"), F.sum("edit_cnt").alias("edit_cnt"))
            .withColumn("cnt", F.col("history_cnt") + F.col("edit_cnt")))


def merge_edit_batch(table: DataFrame | None, suggestions: DataFrame,
                     batch: DataFrame) -> DataFrame:
    """Upsert one batch of edits into the keyed table of final tags.

    The table holds request_id, tags, last_edited_at and applied (the edit
    ids already folded in).  A batch's edits that the stored row has already
    applied are skipped, so merging the same batch again changes nothing.
    Requests without a row start from their suggestion.  Returns the whole
    new table; rows the batch does not touch pass through unchanged.
    """
    spark = batch.sparkSession
    if table is None:
        table = spark.createDataFrame(
            [], "request_id bigint, tags array<string>, last_edited_at timestamp, "
                "applied array<bigint>")
    grouped = ordered_edits(unique_edits(batch).join(suggestions.select("request_id"),
                                                     "request_id", "left_semi"))
    touched = (grouped.join(table.withColumnRenamed("tags", "stored")
                            .withColumnRenamed("last_edited_at", "stored_last"), "request_id", "left")
               .join(suggestions.withColumnRenamed("tags", "suggested"), "request_id", "left"))
    applied = F.coalesce(F.col("applied"), F.array().cast("array<bigint>"))
    fresh = F.filter("edits", lambda e: ~F.array_contains(applied, e["edit_id"]))
    start = F.coalesce(F.col("stored"), F.col("suggested"))
    updated = touched.select(
        "request_id",
        apply_edits(start, fresh).alias("tags"),
        F.greatest(F.col("stored_last"), F.col("last_edited_at")).alias("last_edited_at"),
        F.array_sort(F.array_distinct(F.concat(applied, F.transform("edits", lambda e: e["edit_id"]))))
        .alias("applied"))
    untouched = table.join(grouped.select("request_id"), "request_id", "left_anti")
    return untouched.unionByName(updated)


def suggestion_acceptance(suggestions: DataFrame, final: DataFrame) -> DataFrame:
    """Per tag over edited requests: how often it was suggested, kept,
    removed, or added by hand."""
    j = final.select("request_id", F.col("tags").alias("f")).join(
        suggestions.select("request_id", F.col("tags").alias("s")), "request_id")
    both = j.select("s", "f", F.explode(F.array_distinct(F.concat("s", "f"))).alias("tag"))
    in_s = F.array_contains("s", F.col("tag"))
    in_f = F.array_contains("f", F.col("tag"))

    def n(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1)))

    return (both.groupBy("tag")
            .agg(n(in_s).alias("suggested"), n(in_s & in_f).alias("kept"),
                 n(in_s & ~in_f).alias("removed"), n(~in_s & in_f).alias("added")))
