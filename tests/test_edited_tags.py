"""Final tags of requests whose edits arrive as a stream, late, twice and out of order."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from table_folders import data_dirs
from tagsmith.streaming.edited_tags import EditedTags

DIRS = data_dirs()


def test_edits_in_any_order(spark, tmp_path):
    """Made-up edits: the second of a request arrives first, and one comes again later."""
    first = (1, ["b"], ["x, y,x"])
    second = (2, ["x"], ["b", " "])
    suggestions = spark.createDataFrame([(7, ["a", "b"]), (8, ["c"]), (9, [])], "request_id long, tags array<string>")
    edited = EditedTags(str(tmp_path / "out"))

    def arrive(*edits):
        rows = [(i, request, datetime(2020, 1, 1) + timedelta(minutes=i), removed, added)
                for request, (i, removed, added) in edits]
        frame = spark.createDataFrame(rows, "edit_id long, request_id long, edited_at timestamp, "
                                            "removed array<string>, added array<string>")
        frame.coalesce(1).write.mode("append").parquet(str(tmp_path / "edits"))
        stream = spark.readStream.schema(frame.schema).parquet(str(tmp_path / "edits"))
        edited.start(stream, str(tmp_path / "checkpoint")).awaitTermination()
        return {r.request_id: (r.tags, r.edits) for r in edited.final_tags(spark, suggestions).collect()}

    assert arrive((7, second), (404, first)) == {7: (["a", "b"], 1)}
    assert arrive((7, first), (9, (3, None, ["n"]))) == {7: (["a", " y", "b"], 2), 9: (["n"], 1)}
    assert arrive((7, second), (8, (4, ["c"], None))) == {7: (["a", " y", "b"], 2), 9: (["n"], 1), 8: ([], 1)}
