"""Jobs over the raw topics: payload checks, responses and replays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagsmith.operators import messages as msg
from tagsmith.plans.common import load
from tagsmith.session import new_work_dir
from tagsmith.sources.tables import QUESTIONS, REQUESTS, RESPONSES


def repeated_request_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.repeated_request_payloads(load(spark, data_dir, REQUESTS))


def dedupe_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.dedupe_responses(load(spark, data_dir, RESPONSES))


def route_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses addressed by session, written to one folder per session
    bucket (hash of sid) and a separate folder for responses without a sid;
    returns the routed rows read back."""
    routed = msg.route_by_session(load(spark, data_dir, RESPONSES))
    out = new_work_dir(spark, "routed_responses")
    msg.write_routed(routed, out)
    return msg.read_routed(spark, out)


def replay_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every history row as a request message, written gzip-compressed
    as JSON lines (the format a topic loader or file source takes); returns
    the stamped messages read back."""
    replay = msg.replay_questions(load(spark, data_dir, QUESTIONS))
    out = new_work_dir(spark, "replayed_requests")
    replay.write.option("compression", "gzip").json(out)
    return spark.read.schema("id bigint, value string, sent_us bigint").json(out)
