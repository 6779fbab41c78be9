"""Unanswered requests, from streams cut into micro-batches and stopped between them."""

from __future__ import annotations
from datetime import datetime, timedelta

import pytest

import brute
from table_folders import data_dirs
from tagsmith.sources.tables import SCHEMAS
from tagsmith.streaming.outages import OutageMonitor

DIRS = data_dirs()


def test_reports_while_running(spark, tmp_path):
    """Made-up topics that grow: a reply before its request, a late one, and a request
    that is overdue only after the next has come."""
    at = datetime(2020, 1, 1, 12)

    def minutes(n):
        return at + timedelta(minutes=n)

    def arrive(requests, replies):
        rows = [(i, "q", 0, i, t, None, f'{{"title":"t{i}"}}') for i, t in requests]
        spark.createDataFrame(rows, SCHEMAS["requests"]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/requests")
        rows = [(i, i, "a", 0, offset, t) for i, offset, t in replies]
        spark.createDataFrame(rows, SCHEMAS["reply_log"]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/reply_log")

    def run():
        monitor = OutageMonitor(f"{tmp_path}/out")
        streams = (spark.readStream.schema(SCHEMAS[t]).parquet(f"{tmp_path}/{t}") for t in ("requests", "reply_log"))
        monitor.start(*streams, f"{tmp_path}/checkpoint").awaitTermination()
        reports = monitor.reports.read(spark).collect()
        last = max((r.batch_id for r in reports), default=None)
        return {r.request_id for r in reports if r.batch_id == last}, {r.request_id for r in monitor.unanswered(spark).collect()}

    arrive([(1, minutes(0)), (2, minutes(1))], [(3, 5, minutes(19)), (2, None, minutes(2))])
    assert run() == (set(), {1, 2})
    arrive([(3, minutes(20)), (4, minutes(21))], [])
    assert run() == ({1, 2}, {1, 2, 4})
    arrive([(5, minutes(22))], [(1, 6, minutes(10)), (2, 7, minutes(11) + timedelta(microseconds=1))])
    assert run() == ({2}, {2, 4, 5})
