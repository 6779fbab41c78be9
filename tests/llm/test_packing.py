"""Packed sequences: every id once, within all limits, with little padding."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from test_operators import DOCS, docs, empty, texts, vocabulary
from tokenizers import Tokenizer

from tagsmith.llm import packing
from tagsmith.llm.packing import Limits

TOKENIZER = vocabulary("byte_bpe_50k.json")


def check(rows, limits):
    """Pieces per document and tokens per sequence, after checking the places."""
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.length > 0 and len(r.ids) == 4 * r.length
        sequences[r.sequence_id].append(r)
        documents[r.doc_id].append(r)
    for parts in sequences.values():
        end = 0
        for p in sorted(parts, key=lambda p: p.offset):
            assert p.offset == end
            end += p.length
        assert end <= limits.tokens and len(parts) <= limits.segments
        assert sum(p.n_loss for p in parts) <= limits.loss_tokens
    return documents, [sum(p.length for p in parts) for parts in sequences.values()]


def whole(parts):
    assert [p.start for p in sorted(parts, key=lambda p: p.start)] == np.cumsum(
        [0] + [p.length for p in sorted(parts, key=lambda p: p.start)])[:-1].tolist()
    return b"".join(p.ids for p in sorted(parts, key=lambda p: p.start))


def test_every_id_once(docs, texts, empty):
    tokenizer, limits = Tokenizer.from_file(TOKENIZER), Limits(tokens=64, segments=9, loss_tokens=64)
    documents, sizes = check(packing.pack_documents(docs, TOKENIZER, 1, limits).collect(), limits)
    for i, text in texts.items():
        ids = tokenizer.encode(text.decode(), add_special_tokens=False).ids + [1]
        assert whole(documents[i]) == np.array(ids, np.uint32).tobytes()
        assert {p.doc_tokens for p in documents[i]} == {len(ids)}
    assert len(documents) == len(texts)
    assert sum(sizes) > 0.9 * 64 * len(sizes)
    assert packing.pack_documents(empty, TOKENIZER, 1).count() == 0


def test_prompts_bear_no_loss(spark):
    """Made-up instruction data: prompts and answers."""
    rows = [(k, "ask " * (k % 50), "answer " * (k * 7 % 90)) for k in range(300)] + [(900, None, None), (901, "x", None)]
    limits = Limits(tokens=128, segments=4, loss_tokens=60, gap=None)
    table = spark.createDataFrame(rows, "doc_id long, prompt string, text string")
    documents, _ = check(packing.pack_documents(table, TOKENIZER, 1, limits).collect(), limits)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for k, prompt, text in rows:
        n_prompt, n_text = (len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in (prompt, text))
        assert sum(p.n_loss for p in documents[k]) == n_text + 1
        assert sum(p.length for p in documents[k]) == n_prompt + n_text + 1
        if n_prompt + n_text < 128 and n_text < 60:
            assert len(documents[k]) == 1  # fits a sequence, so it isn't cut


def test_long_and_repeated_documents(spark):
    texts = ["word " * 1_800_000, "same", "same", "same"]
    table = spark.createDataFrame([(1, t, "s", [1], "d", 1, 1, 1, 1) for t in texts], DOCS)
    _, sizes = check(packing.pack_documents(table, TOKENIZER, 1).collect(), Limits())
    assert sum(sizes) == 1_800_000 + 1 + 1 + 3 * 2  # the last space is a token of its own
    assert len(sizes) == -(-sum(sizes) // 2048)


def test_examples_from_a_table(docs, texts):
    examples = packing.encode_examples(docs, TOKENIZER, 1).cache()
    documents, _ = check(packing.pack_examples(examples, Limits()).collect(), Limits())
    assert len(documents) == len(texts)


def test_largest_share_first():
    limits = Limits(tokens=10, segments=3, loss_tokens=10, gap=None)
    rows = packing.fill_sequences(np.array([6, 5, 4, 3, 2]), np.zeros(5, int), limits)
    assert [sorted(rows[rows[:, 3] == s][:, 0].tolist()) for s in range(2)] == [[0, 2], [1, 3, 4]]
    with pytest.raises(ValueError):
        Limits(tokens=0)
