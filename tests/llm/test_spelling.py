"""Spelling groups against comparing words letter by letter."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from test_operators import DOCS

from tagsmith.llm import spelling


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(a == b[:k] + b[k + 1:] for k in range(len(b)))


def grouped(counts: dict[str, int], ratio: float) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= ratio * counts[word] else None
    out = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        out[word] = form[word], root, counts[word], len(near[word]), counts.get(form[word])
    return out


@pytest.mark.parametrize("seed", range(3))
def test_groups(spark, seed):
    rng = random.Random(seed)  # few letters, so that runs of equal ones and ties are common
    counts = {"".join(rng.choices("abÿ", k=rng.randint(1, 7))): rng.choice([1, 2, 3, 4, 8, 8, 16, 40, 90]) for _ in range(300)}
    found = spelling.group_spellings(spark.createDataFrame(list(counts.items()), "word string, n long"), 3, 2).collect()
    kept = {w: n for w, n in counts.items() if len(w) >= 3 and n >= 2}
    assert len(found) == len(kept)
    assert {r.word: tuple(r)[1:] for r in found} == grouped(kept, 2)


def test_word_counts(spark):
    texts = [None, "", "Straße, STRASSE; É é × ÷ aéb áb", "ǅ x1y A_B\na’b 日本a語", "word" * 5_000, "Ab ab " * 100_000, "Ab ab"]
    rows = [(k % 3, t, "s", [1], "d", 1, 1, 1, 1) for k, t in enumerate(texts)]
    expected = Counter("".join(c.lower() if c.isascii() else c for c in w)
                       for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert dict(spelling.count_words(spark.createDataFrame(rows, DOCS)).collect()) == expected


def test_no_words(spark):
    nothing = spark.createDataFrame([], DOCS)
    assert spelling.group_spellings(spelling.count_words(nothing)).count() == 0
    with pytest.raises(ValueError):
        spelling.group_spellings(nothing, ratio=1)
