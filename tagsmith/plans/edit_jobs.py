"""Jobs over users' tag edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsmith.operators import edits as ed
from tagsmith.operators import recommend as rec
from tagsmith.plans.common import load
from tagsmith.plans.index_jobs import published_counts
from tagsmith.plans.recommend_jobs import accepted_requests
from tagsmith.session import cut_lineage, new_work_dir
from tagsmith.sources import snapshots
from tagsmith.sources.tables import TAG_EDITS


def edited_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accepted requests that users edited; no other request is scored."""
    edited = load(spark, data_dir, TAG_EDITS).select("request_id")
    return accepted_requests(spark, data_dir).join(edited, "request_id", "left_semi")


def edited_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.recommend(edited_requests(spark, data_dir), published_counts(spark, data_dir))


def apply_tag_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final tags of each edited request: its suggestion with the users'
    removals and additions applied in time order."""
    return ed.apply_tag_edits(edited_suggestions(spark, data_dir), load(spark, data_dir, TAG_EDITS))


def retrain_from_edits(spark: SparkSession, data_dir: str, snapshot_root: str | None = None) -> DataFrame:
    """Publish the index counts with users' final tags fed back, as a new
    complete snapshot.  It starts from the history's counts every time, so a
    rerun counts no edit twice."""
    tokens = rec.tokenize_requests(edited_requests(spark, data_dir))
    counts = ed.counts_with_feedback(published_counts(spark, data_dir), tokens, apply_tag_edits(spark, data_dir))
    root = snapshot_root or new_work_dir(spark, "retrained_counts")
    return spark.read.parquet(snapshots.publish(counts, root, sort_by="keyword"))


def suggestion_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    suggestions = cut_lineage(edited_suggestions(spark, data_dir))
    final = ed.apply_tag_edits(suggestions, load(spark, data_dir, TAG_EDITS))
    return ed.suggestion_acceptance(suggestions, final)


def merge_edit_batches(suggestions: DataFrame, batches: list[DataFrame],
                       table_root: str) -> DataFrame:
    """Upsert batches of edits, in order, into the keyed table of final tags
    below ``table_root`` and return the final table.

    Every merge publishes the whole table as a new snapshot version, so
    readers keep the previous version during a merge and a failed merge
    leaves no partial table behind; merging a batch again changes nothing.
    """
    spark = suggestions.sparkSession
    latest = snapshots.latest_path(spark, table_root)
    table = spark.read.parquet(latest) if latest else None
    for batch in batches:
        merged = ed.merge_edit_batch(table, suggestions, batch)
        table = spark.read.parquet(snapshots.publish(merged, table_root, sort_by="request_id"))
    return table.select("request_id", "tags", "last_edited_at")


def edit_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recommended tags of every edited request, materialised in the
    checkpoint folder so repeated merges do not recompute them."""
    return cut_lineage(edited_suggestions(spark, data_dir))


def tag_acceptance_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often users keep the suggested tag at each rank (1 = best score)
    on the requests they edited, to tune how many tags to suggest.

    Columns: rank, suggested (suggestions at that rank on edited requests),
    kept (still in the final tags), kept_share.
    """
    top = cut_lineage(rec.top_k_tags(rec.request_scores(edited_requests(spark, data_dir),
                                                        published_counts(spark, data_dir), rec.TOP_K)))
    suggested = (edited_requests(spark, data_dir).select("request_id").join(top, "request_id", "left")
                 .groupBy("request_id").agg(F.sort_array(F.collect_list("tag")).alias("tags")))
    final = ed.apply_tag_edits(suggested, load(spark, data_dir, TAG_EDITS))
    judged = top.join(final.select("request_id", F.col("tags").alias("final")), "request_id")
    kept = F.array_contains(F.col("final"), F.col("tag"))
    return (judged.groupBy("rank")
            .agg(F.count(F.lit(1)).alias("suggested"), F.count(F.when(kept, 1)).alias("kept"))
            .select("rank", "suggested", "kept",
                    (F.col("kept") / F.col("suggested")).alias("kept_share")))
