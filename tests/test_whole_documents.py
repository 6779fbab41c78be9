"""Messages and store entries must be one whole JSON document.  All values here are
made up."""

from __future__ import annotations

import json

import pytest

from tagsmith.operators import messages as msg
from tagsmith.sources import kv_store

REQUESTS = {
    '{"title":"x"}': "x",
    ' {"title":"x"} ': "x",
    '{"title":"x"}]': None,
    '{"title":"x"}] trailing': None,
    '{"title":"x"},1': None,
    '{"title":"x"}{"title":"y"}': None,
    '{"title":"] , [ } \\" {"}': '] , [ } " {',
    '{"title":1.50,"meta":{"title":1.5}}': "1.50",
    '{"meta":{"title":7},"title":1e3,"tags":[]}': "1e3",
    '{"sid":"title","title":-0.0}': "-0.0",
    '{"title":true,"content":"\\"title\\":5"}': "true",
    json.dumps('{"title":2.50}'): "2.50",
    json.dumps('{"title":"x"}]'): None,
    json.dumps({"content": "\\\"\n" * 20_000, "title": 3.0}): "3.0",
}


def test_requests(spark):
    rows = [(k, v) for k, v in enumerate(REQUESTS)]
    found = msg.decode_requests(spark.createDataFrame(rows, "request_id long, value string")).collect()
    assert {r.request_id: r.title for r in found} == dict(enumerate(REQUESTS.values()))
    assert all((r.error == "malformed") == (r.title is None) for r in found)


ENTRIES = {
    '[{"tag":"a","cnt":1}]': {"a": 1},
    '[{"tag":"a","cnt":1}] garbage': None,
    '[{"tag":"a","cnt":1}][{"tag":': None,
    "[] x": None,
    "[]": {},
    "WrappedArray([a\nb,2], [c,3])": {"a\nb": 2, "c": 3},
    "WrappedArray([a,2\n])": None,
    "WrappedArray([a,b,9223372036854775807])": {"a,b": 2**63 - 1},
    "WrappedArray([a,9223372036854775808])": None,
}


@pytest.mark.parametrize("value,expected", ENTRIES.items())
def test_store_entries(spark, value, expected):
    dump = spark.createDataFrame([("questionTag:k", value)], "key string, value string")
    parsed = kv_store.parse_entries(dump)
    assert {r.tag: r.cnt for r in kv_store.import_entries(parsed).collect()} == (expected or {})
    assert kv_store.quarantined_entries(parsed).count() == (expected is None)
