"""Toxic language by a chain of linear classifiers.

Categories are predicted one after another.  Each is a logistic model over the
words a text has and over the log odds that the categories before it got.  In
training those come from models that haven't seen the text (out-of-fold), so
a later category learns how far to trust an earlier one.

Fitted on a bounded random sample of labelled texts; Spark scores every text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagsmith.llm.blocks import documents, text_blocks
from tagsmith.llm.quality import labelled_sample
from tagsmith.session import cut_lineage

MOST_TRAINING_ROWS = 20_000
MOST_WORDS = 1_000
LEAST_TEXTS = 5
FOLDS = 5
WORD = re.compile(rb"[a-z0-9\x80-\xff]+")


def words_of(text: bytes) -> set[bytes]:
    """Distinct words: letters and digits, A-Z in lower case."""
    return set(WORD.findall(text.lower()))


class Logistic:
    """Logistic regression on sparse 0/1 columns and a few dense ones."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, width: int, dense: np.ndarray, y: np.ndarray,
                 steps: int = 150, ridge: float = 0.05):
        self.words, self.dense, self.base = np.zeros(width), np.zeros(dense.shape[1]), 0.0
        share = (y.sum() + 1) / (len(y) + 2)
        self.base = float(np.log(share / (1 - share)))
        # Steps follow each column's own curvature, with momentum.
        curve = 0.25 * np.concatenate((np.bincount(columns, minlength=width), (dense ** 2).sum(0), [len(y)])) + ridge
        weights = np.concatenate((self.words, self.dense, [self.base]))
        speed, most = np.zeros_like(weights), max(1.0, np.sqrt(np.bincount(rows, minlength=1).max() if len(rows) else 1))
        for _ in range(steps if len(y) else 0):
            self._set(weights, width)
            miss = y - 1 / (1 + np.exp(-self.odds(rows, columns, dense)))
            slope = np.concatenate((np.bincount(columns, miss[rows], width), miss @ dense, [miss.sum()]))
            slope[:-1] -= ridge * weights[:-1]
            speed = 0.9 * speed + slope / curve / most
            weights = weights + speed
        self._set(weights, width)

    def _set(self, weights: np.ndarray, width: int) -> None:
        self.words, self.dense, self.base = weights[:width], weights[width:-1], float(weights[-1])

    def odds(self, rows: np.ndarray, columns: np.ndarray, dense: np.ndarray) -> np.ndarray:
        """Log odds of each row."""
        total = self.base + np.bincount(rows, self.words[columns], len(dense)) + dense @ self.dense
        return np.clip(total, -30, 30)


class ClassifierChain:
    """One model per category, in order."""

    def __init__(self, texts: list[set[bytes]], labels: np.ndarray):
        self.columns = {w: k for k, w in enumerate(self._telling_words(texts, labels))}
        rows, columns = self._sparse(texts)
        fold, width, n = np.arange(len(texts)) % FOLDS, len(self.columns), labels.shape[1]
        self.models, earlier = [], np.zeros((len(texts), 0))
        for y in labels.T:
            self.models.append(Logistic(rows, columns, width, earlier, y))
            unseen = np.zeros(len(texts))
            for k in range(FOLDS if len(self.models) < n else 0):
                rest = np.flatnonzero(fold != k)
                place = np.full(len(texts), -1)
                place[rest] = np.arange(len(rest))
                own = place[rows] >= 0 if len(rows) else np.zeros(0, bool)
                model = Logistic(place[rows[own]], columns[own], width, earlier[rest], y[rest])
                unseen = np.where(fold == k, model.odds(rows, columns, earlier), unseen)
            earlier = np.column_stack((earlier, unseen))

    @staticmethod
    def _telling_words(texts: list[set[bytes]], labels: np.ndarray) -> list[bytes]:
        """The words whose presence says most about a category (chi squared)."""
        found, everywhere, worth = set(), Counter(w for t in texts for w in t), {}
        for y in labels.T:
            here = Counter(w for t, one in zip(texts, y, strict=True) if one for w in t)
            share = y.mean() if len(y) else 0.0
            worth = {w: (here[w] - n * share) ** 2 / (n * share * (1 - share)) for w, n in everywhere.items()
                     if n >= LEAST_TEXTS} if 0 < share < 1 else {}
            found.update(sorted(worth, key=lambda w: (-worth[w], w))[:MOST_WORDS // labels.shape[1]])
        return sorted(found)

    def _sparse(self, texts: list[set[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        known = [[self.columns[w] for w in self.columns.keys() & t] for t in texts]
        return (np.repeat(np.arange(len(texts)), [len(k) for k in known]).astype(np.int64),
                np.array([c for k in known for c in k], np.int64))

    def score(self, texts: list[set[bytes]]) -> np.ndarray:
        """A column of probabilities for each category."""
        rows, columns = self._sparse(texts)
        odds = np.zeros((len(texts), 0))
        for model in self.models:
            odds = np.column_stack((odds, model.odds(rows, columns, odds)))
        return 1 / (1 + np.exp(-odds))


def telling_words(rows: DataFrame, n_categories: int) -> set[bytes]:
    """The words that a chain trained on these rows (y, words) can choose, counted
    and ranked in Spark."""
    ones = [F.sum(F.col("y")[k]).alias(f"ones{k}") for k in range(n_categories)]
    total, *positive = rows.agg(F.count(F.lit(1)), *ones).first()
    counts = cut_lineage(rows.select("y", F.explode("words").alias("word")).groupBy("word")
                         .agg(F.count(F.lit(1)).alias("n"), *ones).where(F.col("n") >= LEAST_TEXTS))
    found = set()
    for k, here in enumerate(positive):
        if here and here < total:
            share = here / total
            worth = (F.col(f"ones{k}") - F.col("n") * share) ** 2 / (F.col("n") * share * (1 - share))
            best = counts.orderBy(worth.desc(), "word").limit(MOST_WORDS // n_categories)
            found.update(bytes(r.word) for r in best.select("word").collect())
    return found


def train_toxicity(docs: DataFrame, labels: DataFrame, categories: list[str],
                   most_rows: int = MOST_TRAINING_ROWS) -> ClassifierChain:
    """Fit on labels (doc_id and a 0/1 column for each category, in the order of
    the chain).  Rows with nulls are left out; without labels every text scores
    one half.  At most ``most_rows`` texts are used; the driver receives
    those of their words that the chain can choose."""
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            found = pa.array([sorted(words_of(t)) for t in texts], pa.list_(pa.binary()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("y"), found],
                                             ["doc_id", "y", "words"])

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [[w for w in t if w in telling] for t in batch.column("words").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("y"),
                                              pa.array(kept, pa.list_(pa.binary()))], ["doc_id", "y", "words"])

    labels = labels.select(F.col("doc_id").cast("long").alias("doc_id"), *(F.col(c).cast("int") for c in categories))
    schema = "doc_id long, y array<int>, words array<binary>"
    rows = cut_lineage(labelled_sample(docs, labels.dropna(), most_rows)
                       .select("doc_id", "text", F.array(*categories).alias("y")).mapInArrow(words, schema))
    telling = telling_words(rows, len(categories))
    rows = rows.mapInArrow(chosen, schema).orderBy("doc_id", "y").toArrow()
    return ClassifierChain([set(w) for w in rows.column("words").to_pylist()],
                           np.array(rows.column("y").to_pylist(), float).reshape(-1, len(categories)))


def score_toxicity(docs: DataFrame, model: ClassifierChain) -> DataFrame:
    """doc_id and scores, the probability of each category in the chain's order,
    for every row; a null text is empty."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            scores = model.score([words_of(t) for t in texts])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores.tolist(), pa.list_(pa.float64()))],
                                             ["doc_id", "scores"])

    return documents(docs).mapInArrow(score, "doc_id long, scores array<double>")
