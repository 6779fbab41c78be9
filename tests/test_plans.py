"""Physical plan shapes the jobs rely on at scale: pruned and filtered
scans, one shuffle per aggregate, a single JSON parse per record, and the
recommender's plan."""

from __future__ import annotations

import re

import pytest

from table_folders import data_dirs
from tagsmith.operators import index as ix
from tagsmith.operators import messages as msg
from tagsmith.operators import recommend as rec
from tagsmith.sources.tables import read_table

DIRS = data_dirs()
pytestmark = pytest.mark.skipif(not DIRS, reason="TEST_DATA_DIR is not set")


def plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def hash_exchanges(text: str) -> list[str]:
    return re.findall(r"Arguments: hashpartitioning\(([^)]*)\)", text)


def test_index_scan_is_pruned_and_filtered(spark):
    counts = ix.keyword_tag_counts(read_table(spark, DIRS[0], "questions"))
    text = plan(counts)
    assert "ReadSchema: struct<title:string,tags:string>" in text
    assert "IsNotNull(title)" in text and "IsNotNull(tags)" in text
    exchanges = hash_exchanges(text)
    assert len(exchanges) == 1 and "keyword" in exchanges[0] and "tag" in exchanges[0]
    assert "partial_count" in text


def test_request_json_is_parsed_once(spark):
    decoded = msg.decode_requests(read_table(spark, DIRS[0], "requests"))
    text = plan(decoded)
    # one parse of the record, one of a record that is itself a JSON string
    assert text.count("VariantExpressionEvalUtils.parseJson") == 2


def test_small_index_leaves_requests_in_place(spark):
    counts = spark.createDataFrame([("sort", "c", 1)], "keyword string, tag string, cnt bigint").limit(1)
    reqs = spark.createDataFrame([(1, "sort list"), (2, "java map")], "request_id bigint, title string")
    text = plan(rec.recommend(reqs, counts))
    assert "WindowGroupLimit" in text
    assert len([e for e in hash_exchanges(text) if e.startswith("request_id")]) <= 2


def test_matches_are_summed_before_they_move(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        counts = ix.keyword_tag_counts(read_table(spark, DIRS[0], "questions"))
        reqs = spark.createDataFrame([(1, "sort list")], "request_id bigint, title string")
        text = plan(rec.recommend(reqs, counts))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Matches are added up inside the tasks and never become rows.
    assert "MapInArrow" in text and "Join" not in text
    assert any(e.startswith("keyword") for e in hash_exchanges(text))


def test_first_delivery_is_one_aggregate(spark):
    text = plan(msg.dedupe_responses(read_table(spark, DIRS[0], "responses")))
    assert "Window" not in text and len(hash_exchanges(text)) == 1
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,received_at:timestamp" in text \
        or "ReadSchema: struct<delivery_id:bigint,topic:string" in text


def test_index_is_copied_for_few_shares_of_requests(spark):
    """However many shuffle partitions there are."""
    counts = spark.range(3000).selectExpr("concat('w', id % 100) AS keyword", "concat('t', id DIV 100) AS tag", "id AS cnt")
    reqs = spark.createDataFrame([(1, "w1 w2"), (2, "w3")], "request_id bigint, title string")
    width = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        scores = rec.request_scores(reqs, counts, 3)
        assert scores.rdd.getNumPartitions() <= 4 * spark.sparkContext.defaultParallelism
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", width)
    assert [(r.request_id, r.tag, r.score) for r in rec.top_k_tags(scores, 1).orderBy("request_id").collect()] == [
        (1, "t29", 5803), (2, "t29", 2903)]
