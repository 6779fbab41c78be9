"""Jobs with reference SQL give the same rows as DuckDB running it over the
same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from table_folders import data_dirs
from tagsmith.plans import history_jobs, index_jobs, message_jobs, metric_jobs, reference_sql

DIRS = data_dirs()
pytestmark = pytest.mark.skipif(not DIRS, reason="TEST_DATA_DIR is not set")

JOBS = {
    "tag_popularity": history_jobs.tag_popularity,
    "tag_cooccurrence": history_jobs.tag_cooccurrence,
    "tag_trends_by_month": history_jobs.tag_trends_by_month,
    "explode_tags": index_jobs.explode_tags,
    "dedupe_responses": message_jobs.dedupe_responses,
    "producer_throughput": metric_jobs.producer_throughput,
    "repeated_request_payloads": message_jobs.repeated_request_payloads,
    "send_rate_per_second": metric_jobs.send_rate_per_second,
    "dedupe_questions": history_jobs.dedupe_questions,
    "running_send_rate": metric_jobs.running_send_rate,
    "owner_tag_profile": history_jobs.owner_tag_profile,
    "tag_variants": history_jobs.tag_variants,
    "message_latency": metric_jobs.message_latency,
    "running_latency": metric_jobs.running_latency,
}
TABLES = ("questions", "requests", "responses", "send_log", "tag_edits", "store_dump", "plain_lines")


def norm(v):
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 9))
    if hasattr(v, "is_finite"):
        return ("f", round(float(v), 9))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("f", round(float(v), 9))
    return v


def test_every_sql_file_has_a_job():
    assert set(reference_sql.names()) == set(JOBS)


@pytest.mark.parametrize("d", DIRS)
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, d, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    cur = con.execute(reference_sql.load(name))
    cols = [c[0] for c in cur.description]
    expected = sorted((tuple(norm(v) for v in row) for row in cur.fetchall()), key=repr)
    df = JOBS[name](spark, d).select(*cols)
    got = sorted((tuple(norm(v) for v in row) for row in df.collect()), key=repr)
    assert got == expected
