"""Aligning two tokenizers, against walking through their tokens one by one."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from test_operators import DOCS, by_id, docs, empty, texts, vocabulary
from tokenizers import Tokenizer

from tagsmith.llm import alignment
from tagsmith.llm.perfect_hash import PerfectHash

MODELS = vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")


def token_bytes():
    """Bytes of each id of both, read off their own decoders."""
    a, b = Tokenizer.from_file(MODELS[0]), sentencepiece.SentencePieceProcessor(model_file=MODELS[1])
    return a, b, alignment.byte_level_bytes(a.get_vocab()), [alignment.piece_bytes(b.id_to_piece(i)) for i in range(len(b))]


def walk(text, a, b, a_bytes, b_bytes):
    """Groups and links of one text, None if it has no tokens."""
    one, two = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    raw = (" " + text).encode()
    if not text or b"".join(a_bytes[i] for i in one) != raw or b"".join(b_bytes[i] for i in two) != raw:
        return None
    owner_a = [k for k, i in enumerate(one) for _ in a_bytes[i]]
    owner_b = [k for k, i in enumerate(two) for _ in b_bytes[i]]
    links = [(one[i], two[j]) for i, j in sorted(set(zip(owner_a, owner_b)))]
    groups, start = [], 0
    for at in range(1, len(raw) + 1):
        if at == len(raw) or (owner_a[at] != owner_a[at - 1] and owner_b[at] != owner_b[at - 1]):
            groups.append(",".join(str(one[i]) for i in sorted(set(owner_a[start:at]))) + "|"
                          + ",".join(str(two[i]) for i in sorted(set(owner_b[start:at]))))
            start = at
    return len(one), len(two), groups, links


def expected(texts):
    models = token_bytes()
    models[0].encode_special_tokens = True
    found = {i: walk(t.decode(), *models) for i, t in texts.items()}
    counts, top = Counter(), defaultdict(int)
    for f in found.values():
        counts.update(set(f[3]) if f else ())
    for (a, _), n in counts.items():
        top[a] = max(top[a], n)
    return {i: (0, 0, 0, 0, 0, 0, "") if f is None else
            (f[0], f[1], len(f[2]), len(f[3]), sum(counts[p] == top[p[0]] for p in f[3]), sum(counts[p] for p in f[3]),
             ";".join(f[2])) for i, f in found.items()}


def test_alignment(docs, texts):
    found = alignment.align_documents(docs, *MODELS, alignment.count_pairs(docs, *MODELS)).collect()
    assert len(found) == len(texts)
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected(texts)


def test_odd_texts(spark):
    """Made up: a long text, signs that one tokenizer changes, wide white space."""
    odd = ["a ▁b", "<|endoftext|> <s> </s>", "x  y", " x", "x ", "tab\t y", "new\n\nline\nz", "  wide", "日本語 の 文", "🙂🙂 ok",
           "long" * 3_000, "w1 w2 " * 200_000, "é ﬁ ①"]
    rows = {k: t.encode() for k, t in enumerate(odd)}
    table = spark.createDataFrame([(k, t, "s", [1], "d", 1, 1, 1, 1) for k, t in enumerate(odd)], DOCS)
    found = by_id(alignment.align_documents(table, *MODELS, alignment.count_pairs(table, *MODELS)))
    assert {i: tuple(r)[1:] for i, r in found.items()} == expected(rows)
    assert found[0].n_a == 0 and found[0].groups == ""


def test_pairs_never_counted(docs, empty, texts):
    counts = alignment.count_pairs(empty, *MODELS)
    rows = by_id(alignment.align_documents(docs, *MODELS, counts))
    assert all(r.n_best == r.count_sum == 0 for r in rows.values())
    assert sum(r.n_links for r in rows.values()) > 0
    assert alignment.align_documents(empty, *MODELS, counts).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 63, 64, 5_000])
def test_perfect_hash(n):
    keys = np.random.default_rng(n).permutation(np.arange(n, dtype=np.uint64) * np.uint64(7))
    numbers = PerfectHash.build(keys)
    assert sorted(numbers.find(keys).tolist()) == list(range(n))
    assert numbers.find(np.array([3], np.uint64)).max() < max(n, 1)


def test_parts_merge_in_levels(spark, monkeypatch):
    monkeypatch.setattr(alignment, "FAN_IN", 3)
    rows = [(b, p, bytes([p])) for b in range(2) for p in range(20)]
    parts = spark.createDataFrame(rows, alignment.PARTS)
    merged = alignment.merge_parts(parts, 20, lambda _, payloads: b"".join(sorted(payloads)))
    assert {r.bucket: sorted(r.payload) for r in merged.collect()} == {0: list(range(20)), 1: list(range(20))}
