"""Reply audit, session answers, retraining and authors' tag moves against
plain-Python restatements."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest

import brute
from table_folders import data_dirs
from tagsmith.plans import edit_jobs, history_jobs, metric_jobs, recommend_jobs

DIRS = data_dirs()
pytestmark = pytest.mark.skipif(not DIRS, reason="TEST_DATA_DIR is not set")


def first_deliveries(responses):
    """Response record to its first delivery and its number of deliveries."""
    found = defaultdict(list)
    for r in responses:
        found[r["topic"], r["partition"], r["offset"]].append(r)
    return {k: (min(v, key=lambda r: (r["received_at"], r["delivery_id"])), len(v)) for k, v in found.items()}


@pytest.mark.parametrize("d", DIRS)
def test_audit_replies(spark, tables, d):
    records, written = first_deliveries(tables(d, "responses")), defaultdict(set)
    for r in tables(d, "reply_log"):
        record = (r["topic"], r["partition"], r["offset"])
        if None not in record:
            written[r["request_id"]].add(record)
    expected = {}
    for r in tables(d, "requests"):
        asked = brute.decode(r["value"])
        if asked["error"] is None:
            got = [records[w] for w in written[r["request_id"]] if w in records]
            answers = [brute.decode(first["value"]) for first, _ in got]
            foreign = sum(a["error"] is not None or (a["title"], a["sid"]) != (asked["title"], asked["sid"])
                          for a in answers)
            own = len(got) - foreign
            expected[r["request_id"]] = (len(written[r["request_id"]]), len(got), sum(n for _, n in got), foreign,
                                         "unanswered" if own == 0 else "answered" if own == 1 else "repeated")
    rows = metric_jobs.audit_replies(spark, d).collect()
    assert len(rows) == len(expected)
    assert {r[0]: tuple(r[1:]) for r in rows} == expected


@pytest.mark.parametrize("d", DIRS)
def test_author_tag_moves(spark, tables, d):
    by_author = defaultdict(list)
    for q in brute.current_rows(tables(d, "questions")).values():
        tags = brute.tag_set(q["tags"])
        if q["owner_user_id"] is not None and tags:
            by_author[q["owner_user_id"]].append((q["creation_date"], q["id"], set(tags)))
    moves, authors = Counter(), defaultdict(set)
    for author, asked in by_author.items():
        asked.sort(key=lambda q: q[:2])
        for (*_, a), (*_, b) in zip(asked, asked[1:]):
            for pair in ((x, y) for x in a for y in b - a):
                moves[pair] += 1
                authors[pair].add(author)
    rows = history_jobs.author_tag_moves(spark, d).collect()
    assert len(rows) == len(moves) > 0
    assert {(r.from_tag, r.to_tag): (r.moves, r.authors) for r in rows} == {
        p: (n, len(authors[p])) for p, n in moves.items()}


@pytest.mark.parametrize("d", DIRS)
def test_retrain_from_edits(spark, tables, tmp_path, d):
    history = brute.counts((r["title"], r["tags"]) for r in tables(d, "questions"))
    titles = {r.request_id: r.title for r in recommend_jobs.accepted_requests(spark, d).collect()}
    learned = Counter()
    for r in edit_jobs.apply_tag_edits(spark, d).collect():
        learned.update((k, t) for k in brute.request_keywords(titles[r.request_id]) for t in set(r.tags))
    for _ in range(2):  # a rerun changes nothing
        rows = edit_jobs.retrain_from_edits(spark, d, str(tmp_path)).collect()
        assert {(r.keyword, r.tag): (r.history_cnt, r.edit_cnt, r.cnt) for r in rows} == {
            p: (history.get(p, 0), learned[p], history.get(p, 0) + learned[p]) for p in history.keys() | learned.keys()}
        assert len(rows) == len(history.keys() | learned.keys())
