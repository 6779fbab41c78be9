"""Scoring texts by an interpolated, modified Kneser-Ney n-gram model.

Words are runs of anything but ASCII white space, A-Z in lower case; every
document ends with one more token, which also stands before its first word.
Spark counts words and the longest n-grams, triples by default, and derives the
shorter ones from these.  The model is sorted hash arrays in the shared folder
that the scoring tasks map into memory:

    words     hash of the word, count
    arrivals  per word: distinct words it follows
    grams     per length from 2: the n-grams and their counts; shorter ones than
              the longest count the distinct words before them
    contexts  per length: total of the n-grams that a context starts, and the
              discounted mass they leave

A common word is no hot spot: tasks count their n-grams before the exchange, so
a bucket gets each one once per task.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from xxhash import xxh64_intdigest

from tagsmith.llm.arrays import COUNTS, SHARD, HashArray, build_hash_array, write_file
from tagsmith.llm.blocks import (PACKED, bucket_bits, count_sorted, documents, mix, pack, text_blocks, unmix,
                                 unpack)
from tagsmith.session import new_work_dir

END = np.uint64(xxh64_intdigest(b""))  # no word is empty
RUN_TOKENS = 3_000_000
SPREAD = np.uint64(0x9E3779B1)  # odd: multiplying by it reorders the 32-bit numbers
LOW = np.uint64(0xFFFFFFFF)
FREE_EXCHANGES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BACK = np.uint64(pow(int(SPREAD), -1, 1 << 32))
SCORES = ("doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def token_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of the texts, and where each text starts."""
    split = [t.lower().split() for t in texts]  # bytes: only A-Z change, only ASCII white space splits
    for words in split:
        words.append(b"")
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    hashes = np.fromiter(map(xxh64_intdigest, chain.from_iterable(split)), np.uint64, int(sizes.sum()))
    return hashes, np.cumsum(sizes) - sizes


def context_keys(context: list[np.ndarray]) -> np.ndarray:
    """Keys of contexts, given as columns of word positions, the farthest word
    first.  An n-gram's key is its context's key XOR its last word, so all that
    follows a context lies together, and contexts are spread over the buckets."""
    keys = (context[0].astype(np.uint64) * SPREAD & LOW) << np.uint64(32)
    for word in context[1:]:
        keys = mix(keys ^ word.astype(np.uint64))
    return keys


def gram_words(keys: np.ndarray, rest: list[np.ndarray]) -> list[np.ndarray]:
    """The words of n-grams, from their keys and their words after the second."""
    for word in reversed(rest):
        keys = unmix(keys ^ word)
    return [(keys >> np.uint64(32)) * BACK & LOW, keys & LOW, *rest]


def squeezed(keys: np.ndarray, *columns: np.ndarray) -> bytes:
    """N-grams (keys, words after the second, counts) for the exchange: their words in
    order, so that neighbours share them, byte by byte, compressed.  They take less
    than half the space of their keys."""
    *rest, counts = columns
    words = [w.astype(np.uint32) for w in gram_words(keys, rest)]
    order = np.lexsort(words[::-1])
    first, *others = (w[order] for w in words)
    columns = [np.diff(first, prepend=np.uint32(0)), *others, counts[order].astype("f4")]
    planes = b"".join(c.view(np.uint8).reshape(-1, 4).T.tobytes() for c in columns)
    return len(keys).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unsqueezed(payload: bytes, n: int) -> tuple[np.ndarray, ...]:
    """Keys, words after the second and counts of n-grams, in no order."""
    size = int.from_bytes(payload[:8], "little")
    planes = np.frombuffer(pa.decompress(payload[8:], 4 * size * (n + 1), "zstd", asbytes=True), np.uint8)
    first, *others, counts = np.ascontiguousarray(planes.reshape(n + 1, 4, size).transpose(0, 2, 1)).view(np.uint32)[..., 0]
    words = [np.cumsum(first, dtype=np.uint32), *others]
    return context_keys(words[:-1]) ^ words[-1].astype(np.uint64), *words[2:], counts.view("f4")


def windows(ids: np.ndarray, starts: np.ndarray, order: int, end: int) -> tuple[list[np.ndarray], np.ndarray]:
    """For every token the words before it, the farthest first, and its place in
    its text; ``end`` stands for what would lie before the text."""
    place = np.arange(len(ids)) - np.repeat(starts, np.diff(np.append(starts, len(ids))))
    return [np.where(place < k, end, np.roll(ids, k)) for k in range(order - 1, 0, -1)], place


def merge_grams(keys: np.ndarray, rest: list[np.ndarray], counts: np.ndarray) -> tuple:
    """Distinct n-grams in the order of their keys, with their total counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return (keys[starts], [r[order[starts]] for r in rest],
            np.add.reduceat(counts[order], starts) if len(keys) else counts)


def discounts(times: np.ndarray) -> np.ndarray:
    """What counts of 0, 1, 2 and 3 or more lose, from how many keys were
    counted once to four times; small corpora that leave these undefined lose
    half of each count up to three."""
    n1, n2, n3, n4 = (float(x) for x in times[:4])
    out = np.array([0.0, 0.5, 1.0, 1.5])
    if n1 and n2:
        y = n1 / (n1 + 2 * n2)
        own = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3 if n3 else 0]
        for k, d in enumerate(own, 1):
            out[k] = d if 0 < d < k else out[k]
    return out


def _runs(batches: Iterator[pa.RecordBatch], columns_of) -> Iterator[list[np.ndarray]]:
    """The columns made of the texts' tokens, in runs of bounded length."""
    held, size = [], 0
    for _, texts in text_blocks(batches):
        held.append(columns_of(*token_hashes(texts)))
        size += len(held[-1][0])
        if size > RUN_TOKENS:
            yield [np.concatenate(c) for c in zip(*held, strict=True)]
            held, size = [], 0
    if size:
        yield [np.concatenate(c) for c in zip(*held, strict=True)]


def _times(counts: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist() + [int(counts.sum())]


@contextmanager
def exchanges_freed(spark: SparkSession) -> Iterator[None]:
    """Spark deletes the exchanged data of each query made here when it ends; the
    counts are written by then, and the exchanges are as large as they are."""
    before = spark.conf.get(FREE_EXCHANGES)
    spark.conf.set(FREE_EXCHANGES, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_EXCHANGES, before)


class NGramModel:
    """Trained on (doc_id, text) rows; see the module.  ``order`` is the length
    of the longest n-grams, 2 or more."""

    def __init__(self, docs: DataFrame, order: int = 3):
        if order < 2:
            raise ValueError("the order must be at least 2")
        docs = documents(docs)
        spark = docs.sparkSession
        self.folder = new_work_dir(spark, "language-model")
        self.order, self.bits = order, bucket_bits(docs)
        with exchanges_freed(spark):
            self._count(spark, docs)

    def _count(self, spark: SparkSession, docs: DataFrame) -> None:
        self.words = self._count_words(docs)
        if len(self.words) > LOW:
            raise ValueError("more than 2^32 distinct words")
        self.tokens = int(self.words.stats[4])
        self.end = self.words.find(np.array([END]))[0]
        self.grams = {self.order: self._collect(self._longest(docs), self.order)}
        for n in range(self.order - 1, 1, -1):
            self.grams[n] = self._collect(self._each_shard(spark, n + 1, self._shorter(), PACKED), n)
        self.loss = {n: discounts(grams.stats) for n, grams in self.grams.items()}
        self.contexts = {n: self._contexts(spark, n) for n in self.grams}
        self.arrivals = self._arrivals(spark)
        self.word_loss = discounts(self.arrivals.stats)

    def _count_words(self, docs: DataFrame) -> HashArray:
        bits = self.bits

        def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for hashes, in _runs(batches, lambda hashes, starts: [hashes]):
                keys, counts = count_sorted(hashes)
                yield from pack(keys, bits, counts.astype(np.uint32))

        def total(payloads: list[bytes]) -> tuple:
            keys, counts = unpack(payloads, "u8", "u4")
            keys, counts = count_sorted(keys, counts.astype(np.uint64))
            return (keys, counts), _times(counts.astype(np.int64))

        return build_hash_array(docs.mapInArrow(emit, PACKED), bits, self.folder, {"key": "u8", "count": "u8"}, total)

    def _longest(self, docs: DataFrame) -> DataFrame:
        """Packed n-grams of the highest order, counted within each task."""
        words, end, order, bits = self.words, self.end, self.order, self.bits

        def grams(hashes: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
            distinct, place = np.unique(hashes, return_inverse=True)
            ids = words.find(distinct)[place]
            context, _ = windows(ids, starts, order, end)
            return [context_keys(context) ^ ids.astype(np.uint64),
                    *(w.astype(np.uint32) for w in [*context, ids][2:])]

        def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for keys, *rest in _runs(batches, grams):
                keys, rest, counts = merge_grams(keys, rest, np.ones(len(keys), np.uint32))
                yield from pack(keys, bits, *rest, counts, write=squeezed)

        return docs.mapInArrow(emit, PACKED)

    def _collect(self, packed: DataFrame, n: int) -> HashArray:
        """Distinct n-grams with their counts.  Those that begin before the token
        in front of a text only carry the counts of shorter ones."""
        rest, end = {f"word{k}": "u4" for k in range(3, n + 1)}, self.end

        def total(payloads: list[bytes]) -> tuple:
            keys, *words, counts = map(np.concatenate, zip(*(unsqueezed(p, n) for p in payloads), strict=True))
            keys, words, counts = merge_grams(keys, words, counts.astype(float))
            first, second, *_ = gram_words(keys, words)
            own = (first != end) | (second != end) | (n == 2)
            return (keys, *words, counts), _times(counts[own].astype(np.int64))

        # Most n-grams occur once.  Counts are exact up to 2^24 and then to seven digits.
        return build_hash_array(packed, self.bits, self.folder, {"key": "u8", **rest, "count": COUNTS}, total)

    def _each_shard(self, spark: SparkSession, n: int, rows_of, schema: str) -> DataFrame:
        """What ``rows_of`` yields for the number, keys, later words and counts of
        each shard of n-grams."""
        grams = self.grams[n]

        def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for k in batch.column("id").to_pylist():
                    keys, *rest, counts = (grams.column(k, c) for c in grams.types)
                    yield from rows_of(k, keys, rest, counts)

        shards = max(1, len(grams.shards))
        return spark.range(0, len(grams.shards), 1, shards).mapInArrow(emit, schema)

    def _shorter(self):
        """Packed n-grams without their first words, counted by how many different
        words come before; at the start of a text, by how often they occur."""
        end, bits = self.end, self.bits

        def rows(_, keys: np.ndarray, rest: list, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
            words = gram_words(keys, rest)[1:]
            counts = np.where(words[0] == end, counts, 1.0)
            keys = context_keys(words[:-1]) ^ words[-1]
            keys, rest, counts = merge_grams(keys, words[2:], counts)
            yield from pack(keys, bits, *rest, counts, write=squeezed)

        return rows

    def _contexts(self, spark: SparkSession, n: int) -> HashArray:
        """Per context of n-grams: their total, and what their discounts leave.  A
        context's n-grams are all in one shard, so nothing is exchanged.

        A context of several words that was followed just once is left out: it is an
        n-gram of the length below, which tells that it was seen."""
        loss, folder, types = self.loss[n], self.folder, {"key": "u8", "total": "f4", "left": "f4"}
        buckets = [s[0] for s in self.grams[n].shards]

        def rows(k: int, keys: np.ndarray, rest: list, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
            keys = keys ^ (rest[-1] if rest else keys & LOW)
            order = np.argsort(keys)
            keys, counts = keys[order], counts[order].astype(float)
            starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            left = np.add.reduceat(loss[np.minimum(counts, 3).astype(int)], starts)
            totals = np.add.reduceat(counts, starts)
            kept = (totals != 1) | (n == 2)
            starts, totals, left = starts[kept], totals[kept], left[kept]
            path = write_file(folder, [keys[starts], totals.astype("f4"), left.astype("f4")])
            yield pa.RecordBatch.from_arrays(
                [pa.array([buckets[k]], pa.int32()), pa.array([path]), pa.array([len(starts)], pa.int64()),
                 pa.array([[]], pa.list_(pa.int64()))], ["bucket", "path", "n", "stats"])

        return HashArray(self.bits, [tuple(s) for s in self._each_shard(spark, n, rows, SHARD).collect() if s.n],
                         types)

    def _arrivals(self, spark: SparkSession) -> HashArray:
        """How many different words each word follows, in the order of ``words``."""
        bits = self.bits
        shift = np.uint64(64 - max(bits, int(len(self.words)).bit_length()))

        def rows(_, keys: np.ndarray, rest: list, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
            words, times = count_sorted(keys & LOW)
            yield from pack(words << shift, bits, times.astype(np.uint32))

        def total(payloads: list[bytes]) -> tuple:
            keys, counts = count_sorted(*unpack(payloads, "u8", "u4"))
            return (keys, counts), _times(counts.astype(np.int64))

        return build_hash_array(self._each_shard(spark, 2, rows, PACKED), bits, self.folder,
                                {"key": "u8", "count": "u4"}, total)

    def log_probabilities(self, hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per token: log10 of its probability after the tokens before it, and
        its count in training."""
        distinct, place = np.unique(hashes, return_inverse=True)
        ids = self.words.find(distinct)
        known = ids >= 0
        counts, alone, spare = np.zeros(len(ids), np.int64), np.zeros(len(ids)), 1.0
        if self.tokens:
            n_pairs = len(self.grams[2])
            counts[known] = self.words.take("count", ids[known])
            arrivals = self.arrivals.take("count", ids[known]).astype(np.int64)
            once, twice = self.arrivals.stats[:2]
            spare = float(self.word_loss[1:] @ [once, twice, len(self.words) - once - twice]) / n_pairs
            alone[known] = (arrivals - self.word_loss[np.minimum(arrivals, 3)]) / n_pairs
        alone += spare / (len(self.words) + 1)
        chance = alone[place]
        if self.tokens:
            ids = ids[place]
            before, at = windows(ids, starts, self.order, self.end)
            rows = np.arange(len(ids))  # tokens whose context was seen
            for n in range(2, self.order + 1):
                rows = rows[(at[rows] >= n - 2) & (before[1 - n][rows] >= 0)]
                keys = context_keys([w[rows] for w in before[1 - n:]])
                context = self.contexts[n].find(keys)
                seen = context >= 0
                if n > 2:
                    seen[~seen] = self.grams[n - 1].find(unmix(keys[~seen])) >= 0
                rows, keys, context = rows[seen], keys[seen], context[seen]
                times, after = np.zeros(len(rows)), np.flatnonzero(ids[rows] >= 0)
                found = self.grams[n].find(keys[after] ^ ids[rows[after]].astype(np.uint64))
                times[after[found >= 0]] = self.grams[n].take("count", found[found >= 0])
                total, left = np.ones(len(rows)), np.full(len(rows), self.loss[n][1])
                more = context >= 0  # the others were followed once
                total[more], left[more] = (self.contexts[n].take(c, context[more]) for c in ("total", "left"))
                chance[rows] = (times - self.loss[n][np.minimum(times, 3).astype(int)] + left * chance[rows]) / total
        return np.log10(chance), counts[place]


def score_texts(docs: DataFrame, model: NGramModel) -> DataFrame:
    """Per row: doc_id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10 probability under add-one word counts) and score (under
    the model; the perplexity is 10 ** (-score / n_tokens)).  A null or empty
    text is its end token alone; without training texts nothing is known and
    both scores are 0."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            hashes, starts = token_hashes(texts)
            chance, counts = model.log_probabilities(hashes, starts)
            base = np.log10((counts + 1) / (model.tokens + len(model.words) + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(np.append(starts, len(hashes)))),
                 pa.array(np.add.reduceat((counts > 0).astype(np.int64), starts)),
                 pa.array(np.full(len(starts), model.tokens)), pa.array(np.add.reduceat(base, starts)),
                 pa.array(np.add.reduceat(chance, starts))],
                ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return documents(docs).mapInArrow(score, SCORES)
