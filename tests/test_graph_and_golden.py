"""Tag graph analytics against brute force, and hand-sized golden cases for
tokenisation, index, recommendation, decoding, edits and CSV reading."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import brute
from table_folders import data_dirs
from tagsmith.operators import edits as ed
from tagsmith.operators import graph
from tagsmith.operators import index as ix
from tagsmith.operators import messages as msg
from tagsmith.operators import recommend as rec
from tagsmith.plans import history_jobs, index_jobs
from tagsmith.sources import kv_store
from tagsmith.sources.csv_history import read_questions_csv

DIRS = data_dirs()


def ENC(s):
    return s.encode("utf-8")


@pytest.mark.skipif(not DIRS, reason="TEST_DATA_DIR is not set")
@pytest.mark.parametrize("d", DIRS)
def test_components_and_pagerank(spark, tables, d):
    pairs = brute.tag_cooccurrence(tables(d, "questions"))
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for (a, b), n in pairs.items():
        if n >= 2:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb, key=ENC)] = min(ra, rb, key=ENC)
    members = defaultdict(list)
    for t in parent:
        members[find(t)].append(t)
    exp = {t: (min(m, key=ENC), len(m)) for m in members.values() for t in m}
    got = {r.tag: (r.component, r.size) for r in history_jobs.tag_components(spark, d).collect()}
    assert got == exp

    nodes = sorted({t for p in pairs for t in p})
    pos = {t: i for i, t in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for (a, b), n in pairs.items():
        w[pos[a], pos[b]] = w[pos[b], pos[a]] = n
    p = w / w.sum(axis=1, keepdims=True)
    r = np.full(len(nodes), 1.0 / len(nodes))
    for _ in range(1000):
        r = 0.15 / len(nodes) + 0.85 * r @ p
    got = {row.tag: row.rank for row in history_jobs.tag_pagerank(spark, d).collect()}
    assert got.keys() == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[t] - r[pos[t]]) for t in nodes) < 1e-9


@pytest.mark.skipif(not DIRS, reason="TEST_DATA_DIR is not set")
@pytest.mark.parametrize(("block_size", "block_rows"), [(1024, 1_000_000), (40, 1_000_000), (1024, 300)])
def test_similar_tags_single_and_many_blocks(spark, tables, block_size, block_rows):
    d = DIRS[0]
    cnt = brute.counts((r["title"], r["tags"]) for r in tables(d, "questions"))
    prof = defaultdict(dict)
    for (k, t), c in cnt.items():
        if t != "":
            prof[t][k] = c
    norm = {t: math.sqrt(sum(c * c for c in v.values())) for t, v in prof.items()}
    exp = {}
    for t, v in prof.items():
        sims = []
        for o, u in prof.items():
            if o == t:
                continue
            s = sum(c * u.get(k, 0) for k, c in v.items()) / (norm[t] * norm[o])
            if s > 1e-12:
                sims.append((round(s, 12), o, s))
        sims.sort(key=lambda x: (-x[0], ENC(x[1])))
        for i, (_, o, s) in enumerate(sims[:5]):
            exp[(t, i + 1)] = (o, s)
    counts = index_jobs.count_keyword_tags(spark, d)
    got = {(r.tag, r.rank): (r.other, r.similarity)
           for r in graph.similar_tags(counts, 5, block_size, block_rows).collect()}
    assert got.keys() == exp.keys()
    for key, (o, s) in exp.items():
        assert abs(got[key][1] - s) < 1e-9
        assert got[key][0] == o or abs(got[key][1] - s) < 1e-9


# --- golden cases on hand-built rows ---------------------------------------

# A tiny question history made up for the test.
HISTORY = [(1, "How to sort a list in Python", "python|list|sorting"),
           (2, "Python list of list", "python|list"),
           (3, "Sort map using Java", "java|sorting"),
           (4, "Java  stream?", "java|stream"),
           (5, "partsums", "scheme|stream"),
           (6, "orphan title", None),
           (7, None, "c++"),
           (8, "How to ?", "meta")]

INDEX = {"": {"java": 1, "stream": 1},
         "java": {"java": 2, "sorting": 1, "stream": 1},
         "list": {"list": 3, "python": 3, "sorting": 1},
         "map": {"java": 1, "sorting": 1},
         "of": {"list": 1, "python": 1},
         "partsums": {"scheme": 1, "stream": 1},
         "python": {"list": 2, "python": 2, "sorting": 1},
         "sort": {"sorting": 2, "java": 1, "list": 1, "python": 1},
         "stream?": {"java": 1, "stream": 1}}

RECOMMENDATIONS = [("sort list", ["list", "python", "sorting"]),
                   ("SORT Java", ["java", "list", "sorting"]),
                   ("partsums partsums map", ["java", "scheme", "stream"]),
                   ("partsums", ["scheme", "stream"]),
                   ("partsums ", ["scheme", "stream"]),
                   (" partsums", ["java", "scheme", "stream"]),
                   ("", ["java", "stream"]),
                   ("   ", []),
                   ("How to ?", []),
                   ("stream", [])]


def history_df(spark):
    return spark.createDataFrame(HISTORY, "id bigint, title string, tags string")


def test_golden_index(spark):
    counts = ix.keyword_tag_counts(history_df(spark))
    got = defaultdict(dict)
    for r in counts.collect():
        got[r.keyword][r.tag] = r.cnt
    assert dict(got) == INDEX
    nested = {r.keyword: [(p.tag, p.cnt) for p in r.tag_counts]
              for r in ix.build_index(history_df(spark)).collect()}
    assert nested == {k: sorted(v.items()) for k, v in INDEX.items()}


def test_golden_recommendations(spark):
    counts = ix.keyword_tag_counts(history_df(spark))
    reqs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(RECOMMENDATIONS)],
                                 "request_id bigint, title string")
    got = {r.request_id: r.tags for r in rec.recommend(reqs, counts).collect()}
    assert got == {i: tags for i, (_, tags) in enumerate(RECOMMENDATIONS)}


def test_laws_word_order_and_disjoint_histories(spark):
    counts = ix.keyword_tag_counts(history_df(spark))
    reqs = spark.createDataFrame([(1, "sort list python"), (2, "python sort list"),
                                  (3, "list python sort")], "request_id bigint, title string")
    got = [r.tags for r in rec.recommend(reqs, counts).orderBy("request_id").collect()]
    assert got[0] == got[1] == got[2] and len(set(got[0])) == len(got[0])
    a = history_df(spark).where(F.col("id") <= 4)
    b = history_df(spark).where(F.col("id") > 4)
    summed = ix.merge_counts(ix.keyword_tag_counts(a), ix.keyword_tag_counts(b))
    assert sorted(summed.collect()) == sorted(counts.collect())


# Request values below are made up for the test: a browser request, one
# carrying its own tags, a replay with a send time, a value encoded twice,
# and broken values.
MESSAGES = [
    ('{"sid":"s1","title":"partsums","content":" "}', None, "s1", None),
    ('{"sid":"s1","title":"partsums","tags":["mine"]}', None, "s1", None),
    ('{"id":7,"title":"map","timestamp":1561000000.123456}', None, None, 1561000000123456),
    ('"{\\"title\\": \\"map\\"}"', None, None, None),
    ('{"sid":"s2"}', "missing_title", None, None),
    ('{bad', "malformed", None, None),
    ('null', "malformed", None, None),
    ('', "malformed", None, None),
    ('{"title":"a","tags":"x"}', "malformed", None, None),
    ('{"title":"a","timestamp":"1.560130000123456E9"}', None, None, 1560130000123456),
    ('{"title":"a","timestamp":"n/a"}', None, None, None),
    ('{"title":{"x":1}}', "malformed", None, None),
    ('[1,2]', "malformed", None, None),
    ('{"title":"a"} trailing', "malformed", None, None),
    ('{"title":"a}"}\n', None, None, None),
]


def test_golden_decoding(spark):
    df = spark.createDataFrame([(i, v) for i, (v, *_rest) in enumerate(MESSAGES)],
                               "request_id bigint, value string")
    got = {r.request_id: r for r in msg.decode_requests(df).collect()}
    for i, (value, error, sid, sent) in enumerate(MESSAGES):
        assert got[i].error == error, value
        assert got[i].sid == sid
        assert got[i].sent_us == sent
        if error is None:
            assert got[i].title is not None


def test_golden_responses_replace_tags(spark):
    counts = ix.keyword_tag_counts(history_df(spark))
    df = spark.createDataFrame([(1, MESSAGES[0][0]), (2, MESSAGES[1][0]), (3, MESSAGES[2][0])],
                               "request_id bigint, value string")
    d = msg.accepted(msg.decode_messages(df).withColumn("broker_ts", F.current_timestamp()))
    tags = rec.recommend(d.select("request_id", "title"), counts)
    out = {r.request_id: r.value for r in msg.encode_responses(d.drop("tags").join(tags, "request_id")).collect()}
    import json
    assert json.loads(out[1]) == {"sid": "s1", "title": "partsums", "content": " ",
                                  "tags": ["scheme", "stream"]}
    assert json.loads(out[2])["tags"] == ["scheme", "stream"]
    doc = json.loads(out[3])
    assert "id" not in doc and doc["tags"] == ["java", "sorting"]


EDITS = [(["java", "list"], ["list"], ["maps"], ["java", "maps"]),
         (["java"], [], ["a,b", " ", "", "java"], ["java", "a", "b"]),
         (["java"], ["absent"], ["Java", " java"], ["java", "Java", " java"]),
         (["java"], None, None, ["java"])]


def test_golden_edits(spark):
    sugg = spark.createDataFrame([(i, s) for i, (s, *_r) in enumerate(EDITS)],
                                 "request_id bigint, tags array<string>")
    edits = spark.createDataFrame(
        [(100 + i, i, "s", r, a) for i, (_, r, a, _f) in enumerate(EDITS)],
        "edit_id bigint, request_id bigint, sid string, removed array<string>, added array<string>")
    edits = edits.withColumn("edited_at", F.current_timestamp())
    got = {r.request_id: r.tags for r in ed.apply_tag_edits(sugg, edits).collect()}
    assert got == {i: f for i, (*_r, f) in enumerate(EDITS)}


def test_merge_is_idempotent(spark):
    sugg = spark.createDataFrame([(1, ["java"])], "request_id bigint, tags array<string>")
    edits = spark.createDataFrame(
        [(1, 1, ["java"], ["go"], "2019-06-13 10:00:00"), (2, 1, None, ["rust"], "2019-06-15 10:00:00")],
        "edit_id bigint, request_id bigint, removed array<string>, added array<string>, t string"
    ).withColumn("edited_at", F.col("t").cast("timestamp"))
    first = ed.merge_edit_batch(None, sugg, edits.where(F.col("edit_id") == 1))
    second = ed.merge_edit_batch(first, sugg, edits.where(F.col("edit_id") == 2))
    again = ed.merge_edit_batch(second, sugg, edits.where(F.col("edit_id") == 2))
    assert [r.tags for r in second.collect()] == [["go", "rust"]]
    assert sorted(map(tuple, second.collect())) == sorted(map(tuple, again.collect()))


def test_store_value_formats(spark):
    # Dump entries are made up for the test: list text, JSON, an empty list,
    # a tag holding a comma, a count above 2^31, and broken entries.
    dump = spark.createDataFrame([
        ("questionTag:partsums", "collect_list(tagTuple)", "WrappedArray([scheme,1], [stream,1])"),
        ("questionTag:a:b", "f", '[{"tag":"x","cnt":3000000000},{"tag":"x","cnt":1}]'),
        ("questionTag:", "f", "WrappedArray()"),
        ("questionTag:c", "f", "WrappedArray([c,d,2])"),
        ("questionTag:bad", "f", "WrappedArray([scheme,1], [stre"),
        ("questionTag:neg", "f", "WrappedArray([scheme,-1])"),
        ("questionTag:big", "f", "WrappedArray([scheme,99999999999999999999])"),
        ("other:x", "f", "WrappedArray([y,1])"),
    ], "key string, field string, value string")
    parsed = kv_store.parse_entries(dump)
    got = {(r.keyword, r.tag): r.cnt for r in kv_store.import_entries(parsed).collect()}
    assert got == {("partsums", "scheme"): 1, ("partsums", "stream"): 1,
                   ("a:b", "x"): 3000000001, ("c", "c,d"): 2}
    bad = {r.key for r in kv_store.quarantined_entries(parsed).collect()}
    assert bad == {"questionTag:bad", "questionTag:neg", "questionTag:big"}
    index = ix.nest_counts(kv_store.import_entries(parsed))
    back = kv_store.import_entries(kv_store.parse_entries(
        kv_store.export_entries(index).withColumn("field", F.lit("f"))))
    assert sorted(back.collect()) == sorted(kv_store.import_entries(parsed).collect())


def test_csv_shards_read_by_header_name(spark, tmp_path):
    # Two shards written by hand for the test: quoted fields, a line break
    # and doubled quotes inside a body, spaces kept, columns out of order.
    shard1 = ('"tags","body","id","title","score"\n'
              '"python|list","<p>line one\nline ""two""</p>","1","  How to sort? ","5"\n')
    shard2 = ('"tags","body","id","title","score"\n'
              '"","","2","x","0"\n')
    (tmp_path / "a.csv").write_text(shard1)
    (tmp_path / "b.csv").write_text(shard2)
    got = {r.id: r for r in read_questions_csv(spark, str(tmp_path / "*.csv")).collect()}
    assert got["1"].title == "  How to sort? "
    assert got["1"].body == '<p>line one\nline "two"</p>'
    assert got["1"].tags == "python|list"
    assert got["2"].tags in ("", None)


def test_decode_job_writes_quarantine(spark, tmp_path):
    from tagsmith.operators import messages as m
    df = spark.createDataFrame([(i, v) for i, (v, *_r) in enumerate(MESSAGES)],
                               "request_id bigint, value string")
    out = str(tmp_path / "decoded")
    m.write_decoded(m.decode_messages(df), out)
    quarantine = {r.request_id: (r.value, r.error)
                  for r in spark.read.parquet(f"{out}/outcome=rejected").collect()}
    assert quarantine == {i: (v, e) for i, (v, e, *_r) in enumerate(MESSAGES) if e is not None}
    assert spark.read.parquet(f"{out}/outcome=accepted").count() == sum(e is None for _, e, *_r in MESSAGES)


def test_routing_keeps_each_session_in_one_destination(spark, tmp_path):
    # Session ids and tags below are made up for the test.
    rows = [(i, f"s{i % 5}" if i % 7 else None, ["t"]) for i in range(60)]
    routed = spark.createDataFrame(rows, "delivery_id bigint, sid string, tags array<string>")
    out = str(tmp_path / "routed")
    msg.write_routed(routed, out, buckets=4)
    written = spark.read.parquet(out).collect()
    assert sorted(r.delivery_id for r in written) == list(range(60))
    routes = {}
    for r in written:
        if r.sid is None:
            assert r.route == "unaddressed"
        else:
            assert r.route != "unaddressed"
            routes.setdefault(r.sid, set()).add(r.route)
    assert all(len(v) == 1 for v in routes.values())
    only = {r.delivery_id for r in msg.read_routed(spark, out, "s3", buckets=4).collect()}
    assert only == {i for i, sid, _ in rows if sid == "s3"}
