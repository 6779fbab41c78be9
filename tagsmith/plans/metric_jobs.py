"""Jobs over the message logs: throughput, latency, delivery and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagsmith.operators import messages as msg
from tagsmith.operators import metrics as mt
from tagsmith.operators import replies
from tagsmith.plans.common import load
from tagsmith.plans.recommend_jobs import accepted_requests, decoded
from tagsmith.sources.tables import REPLY_LOG, RESPONSES, SEND_LOG, TAG_EDITS


def _chunks(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def message_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.message_latency(load(spark, data_dir, RESPONSES))


def running_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.running_latency(message_latency(spark, data_dir), _chunks(spark))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.latency_quantiles(message_latency(spark, data_dir))


def producer_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.producer_throughput(load(spark, data_dir, SEND_LOG))


def running_send_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.running_send_rate(load(spark, data_dir, SEND_LOG), 100, _chunks(spark))


def send_rate_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.send_rate_per_second(load(spark, data_dir, SEND_LOG))


def replay_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.replay_delivery_check(load(spark, data_dir, SEND_LOG), decoded(spark, data_dir),
                                    message_latency(spark, data_dir))


def audit_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return replies.audit_replies(accepted_requests(spark, data_dir), load(spark, data_dir, REPLY_LOG),
                                 load(spark, data_dir, RESPONSES))


def session_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.session_activity(accepted_requests(spark, data_dir),
                               load(spark, data_dir, TAG_EDITS))
