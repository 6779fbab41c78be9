"""The question table and the release of an index, against plain Python."""

from __future__ import annotations

import pytest

import brute
from table_folders import data_dirs
from tagsmith.plans.question_table import publish_tagged_questions

DIRS = data_dirs()


@pytest.mark.skipif(not DIRS, reason="TEST_DATA_DIR is not set")
@pytest.mark.parametrize("d", DIRS)
def test_tagged_questions(spark, tables, d):
    questions = tables(d, "questions")
    index = brute.by_keyword(brute.counts((q["title"], q["tags"]) for q in questions))
    expected, suggestions = {}, {}
    for q in brute.current_rows(questions).values():
        own = sorted(brute.tag_set(q["tags"]))
        tags = own or (brute.recommend(q["title"], index) if q["title"] is not None else [])
        expected["history", q["id"]] = (q["title"], tags, "author" if own else "suggested", q["creation_date"])
    for r in tables(d, "requests"):
        asked = brute.decode(r["value"])
        if asked["error"] is None and asked["sid"] is not None:
            suggestions[r["request_id"]] = brute.recommend(asked["title"], index)
            expected["live", r["request_id"]] = (asked["title"], suggestions[r["request_id"]], "suggested",
                                                 r["broker_ts"])
    for request_id, final in brute.apply_edits(suggestions, tables(d, "tag_edits")).items():
        title, _, _, asked_at = expected["live", request_id]
        expected["live", request_id] = (title, sorted(final[0]), "edited", asked_at)
    rows = publish_tagged_questions(spark, d).collect()
    assert len(rows) == len(expected)
    for r in rows:
        title, tags, origin, asked_at = expected[r["source"], r["id"]]
        assert (r["title"], r["tags"], r["origin"]) == (title, tags, origin)
        assert brute.micros_of(r["asked_at"]) == brute.micros_of(asked_at)


QUESTION = "id bigint, last_activity_date timestamp, title string, tags string"


def questions(spark, rows):
    return spark.createDataFrame([(i, None, *r) for i, r in enumerate(rows)], QUESTION)
