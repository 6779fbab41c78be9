"""Nearest vectors by inner product, with an inverted multi-index.

The two halves of the vectors are quantised separately, each to its own
centroids; a cell of the index holds the vectors of one pair of centroids.  A
query ranks both halves' centroids and a heap walks over the pairs from the
best sum downwards until enough vectors lie in the cells passed.  Those vectors
are scored exactly.

How many are enough is measured: some of the sample's vectors are compared with all
of it, and the share of vectors that a query passes is the smallest that brings
it the wanted part of its true neighbours.  More vectors than in the sample have
nearer neighbours, which lie in earlier cells.  In 64 dimensions the nearest of
loosely scattered vectors lie in many cells: about half of 50,000 such vectors
have to be passed, and more of fewer.  Data in tight clusters need a small part.

Spark joins queries and vectors by the first half's centroid; a query brings the
second centroids that it passed.  Vectors and queries of one centroid are dealt
into blocks, so a task holds a bounded matrix of each.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagsmith.llm.blocks import share_code
from tagsmith.session import cut_lineage

SAMPLE = 20_000
MOST_CENTROIDS = 256
JUDGES = 256  # vectors of the sample that are compared with all of it
RECALL = 0.95
BLOCK_ROWS = 8_192
QUERY_ROWS = 32_768
NEIGHBOURS = 20


def usable(vectors: DataFrame, length: int | None = None) -> DataFrame:
    """vec_id and embedding (doubles) of the rows that can be compared: no null,
    zero or non-finite vector, and of that ``length``, by default that of most."""
    share_code(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                          F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.where(
        F.col("vec_id").isNotNull() & (F.size("embedding") > 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0))
    if length is None:
        most = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
        length = most[0] if most else 0
    return rows.where(F.size("embedding") == length)


def matrix(column: pa.Array) -> np.ndarray:
    """The equally long lists of an Arrow column as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def centroids(points: np.ndarray, n: int, steps: int = 15) -> np.ndarray:
    """k-means with up to n centres.  It starts from points drawn with a chance that
    grows with their squared distance from those drawn before, the same ones each time."""
    rng = np.random.default_rng(0)
    chosen, far = [0], ((points - points[0]) ** 2).sum(1)
    while len(chosen) < n and far.any():
        chosen.append(int(rng.choice(len(points), p=far / far.sum())))
        far = np.minimum(far, ((points - points[chosen[-1]]) ** 2).sum(1))
    centres = points[chosen]
    for _ in range(steps):
        nearest = quantise(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        sizes = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    return centres


def quantise(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(1) - 2 * points @ centres.T).argmin(1)


class MultiIndex:
    """Centroids of both halves, fitted on a bounded sample that stays at hand,
    and the number of vectors in every cell (at most 256 x 256 numbers)."""

    def __init__(self, vectors: DataFrame, sample: int = SAMPLE):
        n = vectors.count()
        rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("embedding").toArrow()
        self.sample = points = matrix(rows.column("embedding").combine_chunks()) if n else np.zeros((1, 2))
        self.half, k = points.shape[1] // 2, min(MOST_CENTROIDS, max(1, int(n ** 0.5 / 4)))
        self.left, self.right = centroids(points[:, :self.half], k), centroids(points[:, self.half:], k)
        self.sizes = np.zeros((len(self.left), len(self.right)), np.int64)
        for cell, size in vectors.transform(self.cells).groupBy("cell").count().collect():
            self.sizes[divmod(cell, len(self.right))] = size

    def cells(self, vectors: DataFrame) -> DataFrame:
        """The vectors with the cell that each lies in."""
        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = matrix(batch.column("embedding"))
                cell = quantise(x[:, :self.half], self.left) * len(self.right) + quantise(x[:, self.half:], self.right)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int32())],
                                                 [*batch.schema.names, "cell"])

        return vectors.mapInArrow(place, "vec_id long, embedding array<double>, cell int")

    def share_for(self, recall: float, k: int) -> float:
        """The share of all vectors that a query has to pass to meet ``recall`` of
        its k nearest, measured within the sample."""
        points, needed = self.sample, []
        if len(points) <= k + 1:
            return 1.0  # all vectors are wanted
        left, right = quantise(points[:, :self.half], self.left), quantise(points[:, self.half:], self.right)
        for row, query in enumerate(points[:JUDGES]):
            near = points @ query
            near[row] = -np.inf
            nearest = np.argpartition(-near, k)[:k]
            order = (self.left @ query[:self.half])[left] + (self.right @ query[self.half:])[right]
            needed.append((order >= order[nearest, None]).mean(axis=1))
        return float(np.quantile(np.concatenate(needed), recall, method="higher"))

    def passed(self, query: np.ndarray, candidates: float) -> dict[int, list[int]]:
        """The cells, as second centroids by first, that come first in descending
        order of the halves' summed products and hold the share ``candidates``
        of all vectors."""
        left, right = self.left @ query[:self.half], self.right @ query[self.half:]
        by_left, by_right = np.argsort(-left), np.argsort(-right)
        heap, seen, out, held = [(-left[by_left[0]] - right[by_right[0]], 0, 0)], {(0, 0)}, {}, 0
        enough = candidates * self.sizes.sum()
        while heap and held < enough:
            _, a, b = heapq.heappop(heap)
            i, j = int(by_left[a]), int(by_right[b])
            if self.sizes[i, j]:
                out.setdefault(i, []).append(j)
                held += int(self.sizes[i, j])
            for c, d in ((a + 1, b), (a, b + 1)):
                if c < len(left) and d < len(right) and (c, d) not in seen:
                    seen.add((c, d))
                    heapq.heappush(heap, (-left[by_left[c]] - right[by_right[d]], c, d))
        return out


def best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, open_to: np.ndarray,
         k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, vector id, score) of every query's k nearest among the vectors
    open to it (a matrix of booleans), itself left out.
    A matrix product finds them; their scores are then summed in one fixed
    order, so that equal vectors score the same wherever they lie."""
    near = queries @ vectors.T
    near[~open_to | (query_ids[:, None] == ids)] = -np.inf
    if len(ids) > k:
        least = np.partition(near, len(ids) - k, axis=1)[:, len(ids) - k, None]
        rows, columns = np.nonzero((near >= least - 1e-9 * np.abs(least)) & (near > -np.inf))
    else:
        rows, columns = np.nonzero(near > -np.inf)
    scores = (queries[rows] * vectors[columns]).sum(1)
    order = np.lexsort((ids[columns], -scores, rows))
    rows, columns, scores = rows[order], columns[order], scores[order]
    rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[rank < k], ids[columns[rank < k]], scores[rank < k]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, recall: float = RECALL,
                    candidates: float | None = None) -> DataFrame:
    """query_id, rank (from 1), vec_id and score (inner product): the k nearest
    vectors found for every query, a row with the query's own id left out; ties
    go to the smaller vec_id.  Both tables: vec_id, embedding.  ``recall`` is the part
    of the true neighbours to find; ``candidates`` sets the share of all vectors
    that a query passes instead of having it measured (1: an exact search).

    Rows whose vector can't be compared (see ``usable``) take no part.
    """
    vectors = cut_lineage(usable(vectors))
    one = vectors.first()
    queries = usable(queries, len(one.embedding) if one else 0)
    index = MultiIndex(vectors)
    if candidates is None:
        candidates = max(index.share_for(recall, k), (k + 1) / max(1, int(index.sizes.sum())))
    index.sample, n_right = None, len(index.right)  # tasks don't need the sample
    blocks = [max(1, -(-int(n) // BLOCK_ROWS)) for n in index.sizes.sum(1)]
    parts = max(1, -(-queries.count() // QUERY_ROWS))
    keys = ("centroid", "block", "part")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A query goes to every block of the first centroids that it passes."""
        for batch in batches:
            for at in range(0, len(batch), 256):
                some = batch.slice(at, 256)
                part, places = some.column("part").to_pylist(), []
                for row, query in enumerate(matrix(some.column("embedding"))):
                    places += [(row, first, block, part[row], second)
                               for first, second in index.passed(query, candidates).items()
                               for block in range(blocks[first])]
                if places:
                    rows, *own, cells = zip(*places, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [*(pa.array(c, pa.int32()) for c in own), some.column("vec_id").take(pa.array(rows)),
                         some.column("embedding").take(pa.array(rows)), pa.array(cells, pa.list_(pa.int32()))],
                        [*keys, "vec_id", "embedding", "cells"])

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(left) and len(right):
            ids, second = left.column("vec_id").to_numpy(), left.column("cell").to_numpy() % n_right
            x = matrix(left.column("embedding").combine_chunks())
            for at in range(0, len(right), 512):
                some = right.slice(at, 512).combine_chunks()
                asked, cells = some.column("vec_id").to_numpy(), some.column("cells").to_pylist()
                passed = np.zeros((len(some), n_right), bool)
                passed[np.repeat(np.arange(len(some)), list(map(len, cells))), np.concatenate(cells)] = True
                rows, near, scores = best(matrix(some.column("embedding").combine_chunks()), asked, x, ids,
                                          passed[:, second], k)
                found.append((asked[rows], near, scores))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found, strict=True)),
                                 strict=True)))

    first = F.floor(F.col("cell") / n_right).cast("int")
    block = F.pmod(F.xxhash64("vec_id"), F.element_at(F.array(*map(F.lit, blocks)), first + 1)).cast("int")
    entries = index.cells(vectors).select(
        first.alias("centroid"), block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
        "vec_id", "embedding", "cell")
    asked = queries.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")).mapInArrow(
        spread, "centroid int, block int, part int, vec_id long, embedding array<double>, cells array<int>")
    found = (entries.groupBy(*keys).cogroup(asked.groupBy(*keys))
             .applyInArrow(score, "query_id long, vec_id long, score double"))
    nearest = found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(
        F.struct((-F.col("score")).alias("far"), "vec_id"))), 1, k).alias("near"))
    return nearest.select("query_id", F.posexplode("near").alias("at", "v")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("v.vec_id").alias("vec_id"), (-F.col("v.far")).alias("score"))
