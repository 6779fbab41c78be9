"""Text quality by a generalised additive model with pairwise interactions.

The model is a sum of lookup tables: one per feature over its bins and a few
per pair of features.  Training goes round the features and lets each take a
small step with a shallow tree over its bins, many times (cyclic boosting); then
the pairs that explain most of what is left are boosted the same way.  Scoring
finds each value's bin and adds up table entries, for a block of texts at once.

Features describe the text alone.  The model is fitted on a bounded random
sample of labelled texts; Spark computes the features and scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagsmith.llm.blocks import documents, text_blocks

MOST_TRAINING_ROWS = 20_000
BINS = 64
ACCEPTED = 0.7
FEATURES = ("log_bytes", "log_words", "word_bytes", "distinct_words", "repeated_words", "log_line_words",
            "distinct_lines", "lower", "upper", "digits", "spaces", "stops", "symbols", "beyond_ascii")


def _byte_classes() -> np.ndarray:
    """A column per class of bytes: 256 rows of 0 and 1."""
    kinds = np.zeros((256, 7))
    for kind, members in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                                    b" \t\n\r\x0b\x0c", b".,;:?'\"-()")):
        kinds[list(members), kind] = 1
    kinds[128:, 6] = 1
    kinds[:, 5] = 1 - kinds.sum(1)
    return kinds


CLASSES = _byte_classes()


def text_features(texts: list[bytes]) -> np.ndarray:
    """One row of ``FEATURES`` for each text; an empty text has zeros."""
    out = np.zeros((len(texts), len(FEATURES)))
    for row, text in zip(out, texts, strict=True):
        words = text.split()
        if not words:
            continue
        lines = text.split(b"\n")
        n = len(words)
        row[:7] = (np.log1p(len(text)), np.log1p(n), len(text) / n, len(set(words)) / n,
                   sum(map(eq, words, words[1:])) / n, np.log1p(n / len(lines)), len(set(lines)) / len(lines))
        row[7:] = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ CLASSES / len(text)
    return out


def _tree(gain: np.ndarray, weight: np.ndarray, leaves: int = 3) -> np.ndarray:
    """Newton step of each bin by a tree of at most ``leaves`` leaves: the split
    that gains most comes first."""
    sums_g, sums_w = np.append(0, np.cumsum(gain)), np.append(0, np.cumsum(weight))
    edges, ridge = [0, len(gain)], 1.0

    def value(a, b):
        return (sums_g[b] - sums_g[a]) ** 2 / (sums_w[b] - sums_w[a] + ridge)

    for _ in range(leaves - 1):
        best = (1e-9, None)
        for a, b in zip(edges, edges[1:], strict=False):
            at = np.arange(a + 1, b)
            if len(at):
                better = value(a, at) + value(at, b) - value(a, b)
                k = int(better.argmax())
                best = max(best, (float(better[k]), int(at[k])), key=lambda x: x[0])
        if best[1] is None:
            break
        edges = sorted([*edges, best[1]])
    step = np.empty(len(gain))
    for a, b in zip(edges, edges[1:], strict=False):
        step[a:b] = (sums_g[b] - sums_g[a]) / (sums_w[b] - sums_w[a] + ridge)
    return step


class AdditiveModel:
    """Lookup tables over binned features; ``score`` gives the chance of label 1."""

    def __init__(self, x: np.ndarray, y: np.ndarray, rounds: int = 200, pairs: int = 5, rate: float = 0.1):
        self.edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS)[1:-1])) if len(c) else np.zeros(0) for c in x.T]
        self.tables = [np.zeros(len(e) + 1) for e in self.edges]
        self.pairs: list[tuple[int, int, np.ndarray]] = []
        self.trained = bool(len(y))
        share = (y.sum() + 1) / (len(y) + 2)
        self.base = float(np.log(share / (1 - share)))
        bins, total = self._bins(x), np.full(len(y), self.base)
        if not len(y):
            return
        for _ in range(rounds):
            for j, table in enumerate(self.tables):
                p = 1 / (1 + np.exp(-total))
                step = rate * _tree(np.bincount(bins[j], y - p, len(table)), np.bincount(bins[j], p * (1 - p), len(table)))
                table += step
                total += step[bins[j]]
        p = 1 / (1 + np.exp(-total))
        found = sorted(((self._pair_step(bins, i, j, y - p, p * (1 - p))[1], i, j)
                        for i, j in combinations(range(len(bins)), 2)), reverse=True)[:pairs]
        self.pairs = [(i, j, np.zeros((len(self.tables[i]), len(self.tables[j])))) for _, i, j in found]
        for _ in range(rounds // 2):
            for i, j, table in self.pairs:
                p = 1 / (1 + np.exp(-total))
                step = rate * self._pair_step(bins, i, j, y - p, p * (1 - p))[0]
                table += step
                total += step[bins[i], bins[j]]

    def _pair_step(self, bins: list[np.ndarray], i: int, j: int, gain: np.ndarray, weight: np.ndarray
                   ) -> tuple[np.ndarray, float]:
        """The best four quadrants of two features' bins: their steps and gain."""
        shape = (len(self.tables[i]), len(self.tables[j]))
        if min(shape) < 2:
            return np.zeros(shape), 0.0
        flat = bins[i] * shape[1] + bins[j]
        g, w = (np.bincount(flat, v, shape[0] * shape[1]).reshape(shape).cumsum(0).cumsum(1) for v in (gain, weight))
        parts = []
        for s in (g, w):
            low, left, top = s[:-1, :-1], s[:-1, -1:], s[-1:, :-1]
            parts.append(np.stack([low, left - low, top - low, s[-1, -1] - left - top + low]))
        worth = (parts[0] ** 2 / (parts[1] + 1.0)).sum(0)
        a, b = np.unravel_index(worth.argmax(), worth.shape)
        step = np.empty(shape)
        values = parts[0][:, a, b] / (parts[1][:, a, b] + 1.0)
        step[:a + 1, :b + 1], step[:a + 1, b + 1:], step[a + 1:, :b + 1], step[a + 1:, b + 1:] = values
        return step, float(worth[a, b])

    def _bins(self, x: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, c, "right") for e, c in zip(self.edges, x.T, strict=True)]

    def score(self, x: np.ndarray) -> np.ndarray:
        bins = self._bins(x)
        total = self.base + sum(t[b] for t, b in zip(self.tables, bins, strict=True))
        for i, j, table in self.pairs:
            total = total + table[bins[i], bins[j]]
        return 1 / (1 + np.exp(-total))


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """(doc_id, text, the labels' other columns) of at most ``most`` labelled
    documents, drawn by a hash of the id: the same in every run."""
    chosen = labels.orderBy(F.xxhash64("doc_id"), *labels.columns).limit(most)
    return documents(docs).join(F.broadcast(chosen), "doc_id")


def train_quality(docs: DataFrame, labels: DataFrame, most_rows: int = MOST_TRAINING_ROWS) -> AdditiveModel:
    """Fit on labels (doc_id, quality 0 or 1).  Rows with nulls are left out,
    repeated rows count as often as they occur.  Without labels every text
    scores one half.  At most ``most_rows`` texts are used; the driver
    receives their features, 14 numbers each."""
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            yield pa.RecordBatch.from_arrays([batch.column("y"), pa.array(text_features(texts).tolist())], ["y", "x"])

    labels = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("y"))
    rows = (labelled_sample(docs, labels.dropna(), most_rows).select("doc_id", "text", "y").orderBy("doc_id", "y")
            .mapInArrow(features, "y int, x array<double>").toArrow())
    x = np.array(rows.column("x").to_pylist(), float).reshape(-1, len(FEATURES))
    return AdditiveModel(x, rows.column("y").to_numpy().astype(float))


def quality_of(text: Column, model: AdditiveModel) -> Column:
    """The score of a text column, beside whatever else the rows hold."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(text_features([t.encode() for t in texts])))

    return score(text)


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """doc_id and score (0 to 1) of every row; a null text is empty."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(text_features(texts)))],
                                             ["doc_id", "score"])

    return documents(docs).mapInArrow(score, "doc_id long, score double")
