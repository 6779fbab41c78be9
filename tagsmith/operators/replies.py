"""Checks on the recommender's answers.

The recommender logs every response record that it writes, with the request it
answers.  The audit follows each request to its records and on to their
deliveries, and compares each answer with the request it was logged under.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagsmith.operators import messages as msg

RECORD = ["topic", "partition", "offset"]


def first_answers(responses: DataFrame) -> DataFrame:
    """Each response record: its deliveries, and title and sid as first
    delivered.  ``error`` tells why a value is no valid message."""
    first = F.min_by("value", F.struct("received_at", "delivery_id"))
    records = responses.groupBy(*RECORD).agg(first.alias("value"), F.count(F.lit(1)).alias("deliveries"))
    return msg.decode_messages(records, keep=(*RECORD, "deliveries")).select(
        *RECORD, "deliveries", F.col("title").alias("answer_title"), F.col("sid").alias("answer_sid"),
        F.col("error").alias("answer_error"))


def audit_replies(accepted: DataFrame, reply_log: DataFrame, responses: DataFrame) -> DataFrame:
    """Whether each accepted request was answered, once, with its own answer.

    written: records logged for the request (writes that the broker never
    confirmed don't count); received: those that a consumer got; deliveries: how
    often; foreign: received records whose title or sid is not the request's.
    """
    written = reply_log.select("request_id", *RECORD).dropna().distinct()
    followed = (accepted.select("request_id", "title", "sid").join(written, "request_id", "left")
                .join(first_answers(responses), RECORD, "left"))
    own = (F.col("answer_error").isNull() & F.col("answer_title").eqNullSafe(F.col("title"))
           & F.col("answer_sid").eqNullSafe(F.col("sid")))
    counts = followed.groupBy("request_id").agg(
        F.count("offset").alias("written"), F.count("deliveries").alias("received"),
        F.coalesce(F.sum("deliveries"), F.lit(0)).cast("bigint").alias("deliveries"),
        F.count(F.when(F.col("deliveries").isNotNull() & ~own, 1)).alias("foreign"))
    answers = F.col("received") - F.col("foreign")
    return counts.withColumn("status", F.when(answers == 0, "unanswered").when(answers == 1, "answered")
                             .otherwise("repeated"))
