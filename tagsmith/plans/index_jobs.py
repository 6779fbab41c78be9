"""Jobs over the question history: the keyword index and reports on it.

Each job takes a session and the folder holding the input tables and
returns a DataFrame; jobs that publish something write it below the
session's checkpoint root and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsmith.operators import index as ix
from tagsmith.plans.common import load
from tagsmith.session import checkpoint_root, new_work_dir
from tagsmith.sources import snapshots
from tagsmith.sources.tables import QUESTIONS, table_path


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, QUESTIONS)


def history_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat keyword-tag counts over the whole history (only title and tags
    are read from the scan)."""
    return ix.keyword_tag_counts(history(spark, data_dir).select("title", "tags"))


def published_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat counts over the whole history as a written snapshot.

    The snapshot lives below the checkpoint root under a digest of the
    history's files, so every job serving recommendations from the same
    history reads one materialised index instead of rebuilding it, and a
    changed history gets a fresh build.  Writing also cuts the lineage and
    survives lost executors.
    """
    history_path = table_path(data_dir, QUESTIONS)
    root = (f"{checkpoint_root(spark)}/tagsmith/history_counts/"
            f"{snapshots.input_fingerprint(spark, history_path)}")
    existing = snapshots.latest_path(spark, root)
    if existing is None:
        existing = snapshots.publish(history_counts(spark, data_dir), root, sort_by="keyword")
    return spark.read.parquet(existing)


def published_index_root(spark: SparkSession, data_dir: str) -> str:
    """Root of the nested index snapshots built from the history in
    ``data_dir``, keyed by a digest of the history's files; the first call
    for an unchanged history builds and publishes one version, later calls
    reuse it, and a rebuild publishes a newer version beside it."""
    history_path = table_path(data_dir, QUESTIONS)
    root = (f"{checkpoint_root(spark)}/tagsmith/history_index/"
            f"{snapshots.input_fingerprint(spark, history_path)}")
    if snapshots.latest_path(spark, root) is None:
        publish_index(ix.build_index(history(spark, data_dir).select("title", "tags")), root)
    return root


def publish_counts(counts: DataFrame, purpose: str) -> tuple[DataFrame, int]:
    """Write flat counts below the checkpoint root; return them read back
    with their row count."""
    spark = counts.sparkSession
    path = snapshots.publish(counts, new_work_dir(spark, purpose), sort_by="keyword")
    written = spark.read.parquet(path)
    return written, written.count()


def publish_index(index: DataFrame, root: str) -> str:
    """Publish a nested index as a new complete snapshot version."""
    return snapshots.publish(index, root, sort_by="keyword")


def build_tag_index(spark: SparkSession, data_dir: str, snapshot_root: str | None = None,
                    show_preview: bool = True) -> DataFrame:
    """Build the keyword index from the whole history and publish it as a new
    snapshot; returns the published snapshot."""
    root = snapshot_root or new_work_dir(spark, "index")
    path = publish_index(ix.build_index(history(spark, data_dir).select("title", "tags")), root)
    published = spark.read.parquet(path)
    if show_preview:
        ix.preview_index(published, 30).show(30, truncate=False)
    return published


def count_keyword_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_counts(spark, data_dir)


def explode_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return ix.explode_tags(history(spark, data_dir))


def title_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return ix.title_keywords(history(spark, data_dir))


def preview_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return ix.preview_index(ix.nest_counts(history_counts(spark, data_dir)), 30)


def keyword_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    return ix.keyword_fanout(history_counts(spark, data_dir))


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return ix.top_keywords(history_counts(spark, data_dir), 100)


def top_keywords_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    return ix.top_keywords_per_tag(history_counts(spark, data_dir), 10)


def keyword_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return ix.keyword_document_frequency(history(spark, data_dir))


def keyword_tag_pmi(spark: SparkSession, data_dir: str, min_count: int = 5) -> DataFrame:
    return ix.keyword_tag_pmi(history_counts(spark, data_dir), min_count)


def incremental_index_update(base_snapshot: str, new_questions: DataFrame,
                             snapshot_root: str) -> DataFrame:
    """Merge the counts of newly arrived questions into an existing index
    snapshot and publish the result as a new version below
    ``snapshot_root``; returns the merged snapshot.

    The base version is never modified.  A rerun after a failed merge reads
    the same base version and writes another new version, so the batch
    cannot be counted twice; an empty batch reproduces the base.
    """
    spark = new_questions.sparkSession
    base = ix.flatten_index(spark.read.parquet(base_snapshot))
    batch = ix.keyword_tag_counts(new_questions.select("title", "tags"))
    merged_path = publish_index(ix.nest_counts(ix.merge_counts(base, batch)), snapshot_root)
    return spark.read.parquet(merged_path)


def approx_distinct_keywords_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct keywords seen with each tag.  The flat counts already hold
    one row per (keyword, tag), so a plain count per tag is exact and costs
    less than a sketch."""
    return (history_counts(spark, data_dir).groupBy("tag")
            .agg(F.count(F.lit(1)).alias("n_keywords")))


def index_growth_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC calendar month of question creation: how many keywords and
    how many (keyword, tag) pairs of the index were first seen that month,
    to size index rebuilds and follow vocabulary growth.

    Pairs are counted by the rules of the index (every history row as read;
    null title or tags add nothing).  Each pair and each keyword keeps only
    its earliest month in a map-side-combined aggregate, so one shuffle on
    the pair and one on the keyword suffice.
    """
    q = history(spark, data_dir).select("title", "tags", "creation_date")
    month = F.trunc(F.to_date("creation_date"), "month")
    rows = (q.where(F.col("title").isNotNull() & F.col("tags").isNotNull())
            .select(month.alias("month"), "title", "tags"))
    pairs = ix.keyword_tag_months(rows)
    first_pair = pairs.groupBy("keyword", "tag").agg(F.min("month").alias("month"))
    first_keyword = first_pair.groupBy("keyword").agg(F.min("month").alias("month"))
    new_pairs = first_pair.groupBy("month").agg(F.count(F.lit(1)).alias("new_pairs"))
    new_keywords = first_keyword.groupBy("month").agg(F.count(F.lit(1)).alias("new_keywords"))
    return (new_pairs.join(new_keywords, "month", "full_outer")
            .select("month", F.coalesce("new_keywords", F.lit(0)).alias("new_keywords"),
                    F.coalesce("new_pairs", F.lit(0)).alias("new_pairs")))
