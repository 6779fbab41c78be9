"""Jobs over the question history: current rows, tag analytics, backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsmith.operators import authors, bursts, communities, duplicates, graph, review
from tagsmith.operators import history as hist
from tagsmith.operators import recommend as rec
from tagsmith.plans.common import load
from tagsmith.plans.index_jobs import published_counts
from tagsmith.session import new_work_dir
from tagsmith.sources.tables import QUESTIONS


def _current(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return hist.current_questions(load(spark, data_dir, QUESTIONS), columns or None)


def write_keyed_table(df: DataFrame, path: str, key: str) -> DataFrame:
    """Write a table with one row per ``key``, rows sorted by key within each
    file so point lookups skip row groups; returns it read back."""
    df.repartition(key).sortWithinPartitions(key).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def dedupe_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current row of every question, written as a table keyed by id."""
    current = _current(spark, data_dir)
    return write_keyed_table(current, new_work_dir(spark, "current_questions"), "id")


def tag_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.tag_popularity(_current(spark, data_dir, "tags", "creation_date"))


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.tag_cooccurrence(_current(spark, data_dir, "tags"))


def tag_trends_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.tag_trends_by_month(_current(spark, data_dir, "tags", "creation_date"))


def tag_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.tag_variants(load(spark, data_dir, QUESTIONS))


def question_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.question_quality_checks(load(spark, data_dir, QUESTIONS))


def owner_tag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.owner_tag_profile(_current(spark, data_dir, "tags", "owner_user_id"))


def author_tag_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.author_tag_moves(_current(spark, data_dir, "tags", "creation_date", "owner_user_id"))


def backfill_missing_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three tags for every question whose current row has no tags,
    from the index over the whole history; written as a table keyed by id."""
    current = _current(spark, data_dir, "title", "tags")
    untagged = (current.where((F.col("tags").isNull() | (F.col("tags") == ""))
                              & F.col("title").isNotNull())
                .select(F.col("id").alias("request_id"), "title"))
    counts = published_counts(spark, data_dir)
    tags = rec.recommend(untagged, counts)
    out = tags.select(F.col("request_id").alias("id"), "tags")
    return write_keyed_table(out, new_work_dir(spark, "backfilled_tags"), "id")


def tag_components(spark: SparkSession, data_dir: str, min_shared: int = 2) -> DataFrame:
    return graph.tag_components(tag_cooccurrence(spark, data_dir), min_shared)


def tag_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.tag_pagerank(tag_cooccurrence(spark, data_dir))


def similar_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = published_counts(spark, data_dir)
    return graph.similar_tags(counts, 5)


def tag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topics: groups of tags that are mostly used together."""
    pairs = tag_cooccurrence(spark, data_dir).toDF("src", "dst", "weight")
    return communities.communities(pairs).withColumnRenamed("node", "tag")


def tag_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods in which a tag was asked about far more than usual."""
    return bursts.tag_bursts(_current(spark, data_dir, "tags", "creation_date"))


def mark_duplicate_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions whose title repeats an earlier one's, to be linked to it."""
    return duplicates.mark_duplicates(_current(spark, data_dir, "title", "creation_date"))


def review_question_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions whose tags don't fit their title, with tags that fit better."""
    questions = load(spark, data_dir, QUESTIONS).select("id", "title", "tags", "last_activity_date")
    return review.review_tags(questions, published_counts(spark, data_dir))


def recommend_for_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags for each author's last question, from what all authors asked before."""
    earlier, last = authors.split_last_questions(_current(spark, data_dir, "tags", "creation_date", "owner_user_id"))
    return last.join(authors.recommend_for_authors(earlier, last), "owner_user_id").select("owner_user_id", "id", "tags")
