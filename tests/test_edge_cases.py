"""Inputs that the test tables don't hold: message texts made up for the test,
long paths of tags, tiny similarities, empty topics and repeated runs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tagsmith.operators import graph, messages
from tagsmith.operators.recommend import recommend
from tagsmith.plans import message_jobs, recommend_jobs
from tagsmith.sources.snapshots import input_fingerprint

MESSAGES = {
    '{"title":"x"} {"title":"y"}': (None, "malformed"),
    '{"title":"x"} junk}': (None, "malformed"),
    '{"title":"x"},{"title":"y"}': (None, "malformed"),
    '{"title":"x","title":"y"}': ("y", None),
    '{"title":2.0}': ("2.0", None),
    '{"title":1.50}': ("1.50", None),
    '{"title":1e3}': ("1e3", None),
    '"{\\"title\\":1.50}"': ("1.50", None),
    '{"title":"a","tags":[null]}': (None, "malformed"),
    '{"title":"a","tags":["a",null]}': (None, "malformed"),
    '{"title":"a","tags":[]}': ("a", None),
    '{"title":null}': (None, "missing_title"),
}


@pytest.fixture()
def records(spark):
    from tagsmith.session import apply_sql_settings
    apply_sql_settings(spark)
    return lambda texts: spark.createDataFrame(list(enumerate(texts)), "request_id bigint, value string")


def test_decoding(records):
    found = messages.decode_requests(records(MESSAGES)).orderBy("request_id").collect()
    assert {t: (r.title, r.error) for t, r in zip(MESSAGES, found, strict=True)} == MESSAGES


def test_null_timestamp_is_left_out(records):
    decoded = messages.decode_messages(records(['{"title":"x","timestamp":null}', '{"title":"x","timestamp":1.5}']))
    answers = messages.encode_responses(decoded.withColumn("tags", F.array(F.lit("t")))).orderBy("request_id").collect()
    assert [r.value for r in answers] == ['{"title":"x","tags":["t"]}', '{"title":"x","tags":["t"],"timestamp":1.5}']


def test_empty_topics(spark, tmp_path):
    empty = spark.createDataFrame([], "request_id bigint, broker_ts timestamp, key string, value string")
    empty.write.parquet(f"{tmp_path}/requests.parquet")
    assert recommend_jobs.decode_requests(spark, str(tmp_path)).count() == 0
    spark.createDataFrame([], "delivery_id bigint, value string").write.parquet(f"{tmp_path}/responses.parquet")
    assert message_jobs.route_by_session(spark, str(tmp_path)).count() == 0


def test_long_path_is_one_component(spark):
    names = [f"{k * 37 % 151:03d}" for k in range(151)]
    pairs = spark.createDataFrame([(a, b, 2) for a, b in zip(names, names[1:], strict=False)] + [("x", "y", 2), ("y", "z", 1)],
                                  "tag_a string, tag_b string, questions bigint")
    found = {r.tag: (r.component, r["size"]) for r in graph.tag_components(pairs).collect()}
    assert found == {n: ("000", 151) for n in names} | {"x": ("x", 2), "y": ("x", 2)}


def test_tiny_similarity_is_kept(spark):
    rows = [("k", "a", 1), ("k", "b", 1), ("far", "a", 10 ** 7), ("off", "b", 10 ** 7)]
    counts = spark.createDataFrame(rows, "keyword string, tag string, cnt bigint")
    assert {(r.tag, r.other) for r in graph.similar_tags(counts).collect()} == {("a", "b"), ("b", "a")}


def test_common_keyword_with_many_tags(spark):
    counts = spark.range(5000).select(F.lit("sort").alias("keyword"), F.format_string("t%04d", "id").alias("tag"),
                                      F.col("id").alias("cnt"))
    asked = spark.range(300).select(F.col("id").alias("request_id"), F.lit("sort sort").alias("title"))
    assert {tuple(r.tags) for r in recommend(asked, counts).collect()} == {("t4997", "t4998", "t4999")}


def test_replaced_file_changes_the_fingerprint(spark, tmp_path):
    (tmp_path / "part=1").mkdir()
    (tmp_path / "part=1" / "a").write_text("one")
    before = input_fingerprint(spark, str(tmp_path))
    assert before == input_fingerprint(spark, str(tmp_path))
    (tmp_path / "part=1" / "a").write_text("two")
    os.utime(tmp_path / "part=1" / "a", (1, 1))
    assert before != input_fingerprint(spark, str(tmp_path))


def test_replay_reads_the_clock_for_every_message(spark):
    rows = spark.range(200_000).coalesce(1).select("id", F.lit("t").alias("title"), F.lit("b" * 50).alias("body"))
    sent = messages.replay_questions(rows)
    assert sent.select("sent_us").distinct().count() > 1
    exact = F.get_json_object("value", "$.timestamp").cast("decimal(20,6)") * 1_000_000 == F.col("sent_us")
    assert sent.where(~exact).count() == 0
