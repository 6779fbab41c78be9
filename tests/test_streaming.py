"""Streaming jobs equal their batch definitions, across several micro-batches,
a stop and restart from the checkpoint, a re-run batch and an index swap."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

import brute
from table_folders import data_dirs
from tagsmith.sources import snapshots
from tagsmith.sources.tables import  read_table

DIRS = data_dirs()
pytestmark = pytest.mark.skipif(not DIRS, reason="TEST_DATA_DIR is not set")


def us(ts):
    return None if ts is None else brute.micros_of(ts)


def split_into(spark, df, folder, parts, key):
    """Write ``df`` into ``folder`` as ``parts`` appends (several files)."""
    for i in range(parts):
        df.where(F.pmod(F.col(key), F.lit(parts)) == i).coalesce(1).write.mode("append").parquet(folder)


def expected_responses(tables, d):
    q = tables(d, "questions")
    idx = brute.by_keyword(brute.counts((r["title"], r["tags"]) for r in q))
    ok, bad = {}, {}
    for r in tables(d, "requests"):
        m = brute.decode(r["value"])
        if m["error"] is None:
            ok[r["request_id"]] = (m["sid"], m["title"], m["content"], m["sent_us"],
                                   brute.recommend(m["title"], idx))
        else:
            bad[r["request_id"]] = m["error"]
    return ok, bad


def test_snapshot_readers_skip_incomplete_versions(spark, tmp_path):
    root = str(tmp_path / "snap")
    first = snapshots.publish(spark.range(3).toDF("x"), root)
    # an unfinished version: files without the completion marker
    unfinished = f"{root}/{snapshots.next_version_name(spark, root)}"
    spark.range(5).toDF("x").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs",
                                          "false").parquet(unfinished)
    assert snapshots.list_versions(spark, root, complete_only=False)[-1] == unfinished.rsplit("/", 1)[-1]
    assert snapshots.latest_path(spark, root) == first
    second = snapshots.publish(spark.range(7).toDF("x"), root)
    assert snapshots.latest_path(spark, root) == second
    assert snapshots.read_latest(spark, root).count() == 7
    assert spark.read.parquet(first).count() == 3
