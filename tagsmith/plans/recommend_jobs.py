"""Jobs that decode the request topic and recommend tags for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsmith.operators import messages as msg
from tagsmith.operators import recommend as rec
from tagsmith.operators.corrections import correct_keywords
from tagsmith.operators.sessions import session_visits as visits
from tagsmith.plans.common import load
from tagsmith.plans.index_jobs import published_counts
from tagsmith.session import new_work_dir
from tagsmith.sources.tables import REQUESTS, TAG_EDITS


def decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.decode_messages(load(spark, data_dir, REQUESTS))


def accepted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.accepted(decoded(spark, data_dir))


def decode_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode every request record in one pass and write the result split
    by outcome: ``outcome=accepted`` holds the message fields,
    ``outcome=rejected`` is the quarantine (request_id, raw value, reason).
    Returns every record's decoded fields, read back."""
    out = out_dir or new_work_dir(spark, "decoded_requests")
    records = decoded(spark, data_dir)
    msg.write_decoded(records, out)
    schema = records.select(*msg.DECODED_COLUMNS).schema  # an empty topic has no files to infer it from
    return spark.read.schema(schema).parquet(out)


def tokenize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.tokenize_requests(accepted_requests(spark, data_dir))


def lookup_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = published_counts(spark, data_dir)
    return rec.lookup_keywords(tokenize_requests(spark, data_dir), counts)


def score_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = published_counts(spark, data_dir)
    scores = rec.request_scores(accepted_requests(spark, data_dir), counts)
    return scores.where(F.col("tag").isNotNull())


def top_k_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = rec.request_scores(accepted_requests(spark, data_dir), published_counts(spark, data_dir), rec.TOP_K)
    return rec.top_k_tags(scores, rec.TOP_K)


def recommend_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship: three tags for every valid request, from the index over
    the whole history."""
    return rec.recommend(accepted_requests(spark, data_dir), published_counts(spark, data_dir))


def encode_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    answered = rec.recommend(accepted_requests(spark, data_dir), published_counts(spark, data_dir),
                             keep=("sid", "title", "content", "timestamp"))
    return msg.encode_responses(answered)


def unmatched_request_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request keywords the index does not know: a left anti join of the
    request tokens against the index's distinct keywords."""
    tokens = tokenize_requests(spark, data_dir)
    known = published_counts(spark, data_dir).select("keyword").distinct()
    return (tokens.join(known, "keyword", "left_anti").groupBy("keyword")
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 F.count_distinct("request_id").alias("requests")))


def correct_unknown_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The known keyword probably meant by each request keyword that the index
    doesn't know."""
    known = published_counts(spark, data_dir).groupBy("keyword").agg(F.sum("cnt").alias("total"))
    return correct_keywords(unmatched_request_keywords(spark, data_dir), known)


def session_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each browser session's requests, split into visits."""
    return visits(accepted_requests(spark, data_dir), load(spark, data_dir, TAG_EDITS))


def approx_top_request_keywords(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The n most asked request keywords with their counts.

    One pass with map-side partial counts: each task ships one row per
    distinct keyword it saw, so the shuffle is bounded by the keyword
    vocabulary; the counts are exact, well inside any approximation bound.
    """
    counts = (tokenize_requests(spark, data_dir).groupBy("keyword")
              .agg(F.count(F.lit(1)).alias("est")))
    return counts.orderBy(F.desc("est"), F.asc("keyword")).limit(n)


def keyword_coverage_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of arrival on the request topic: request keyword
    occurrences, how many the index knows, and the share, to see when the
    index goes stale.  The known keywords are a distinct set joined by
    keyword, so the check is one shuffle whatever the vocabulary size."""
    acc = accepted_requests(spark, data_dir).select("request_id", "broker_ts", "title")
    tokens = rec.tokenize_requests(acc, keep=("broker_ts",))
    known = (published_counts(spark, data_dir).select("keyword").distinct()
             .withColumn("known", F.lit(1)))
    hour = F.window("broker_ts", "1 hour").start.alias("window_start")
    return (tokens.join(known, "keyword", "left").groupBy(hour)
            .agg(F.count(F.lit(1)).alias("occurrences"), F.count("known").alias("known"))
            .select("window_start", "occurrences", "known",
                    (F.col("known") / F.col("occurrences")).alias("coverage")))
