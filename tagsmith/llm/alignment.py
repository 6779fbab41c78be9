"""Aligning the tokens of two tokenizers over a corpus.

A is a byte-level BPE, B a sentence-piece model that writes a space before each
text; both see the text with that space, so their tokens cover the same bytes.
Tokens whose bytes overlap are linked.  In how many documents each pair of ids is
linked tells which ids correspond.

1. Every task aligns its documents and writes its distinct pairs with their counts.
2. The distinct pairs of all tasks get numbers from minimal perfect hashes, one
   for each bucket.  Pairs of one A id share a bucket.
3. The tasks' counts become dense vectors in the order of these numbers, which are
   summed up a tree.  No task takes in more than ``FAN_IN`` parts at once.
4. The documents are aligned again and look up their pairs; the stored keys tell
   pairs that were never counted.

Neither tokenizer joins anything across a single space between two words, so each
Python worker aligns a word once while it remembers it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tagsmith.llm.arrays import map_file, write_file
from tagsmith.llm.blocks import count_sorted, documents, pack, text_blocks, unpack
from tagsmith.llm.perfect_hash import PerfectHash
from tagsmith.session import new_work_dir

BITS = 6  # of a pair's key that name its bucket; pairs are bounded by the vocabularies
FAN_IN = 64
RUN_PAIRS = 4_000_000
SPREAD, LOW = np.uint64(0x9E3779B1), np.uint64(0xFFFFFFFF)
PARTS = "bucket int, part long, payload binary"
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def byte_level_bytes(vocabulary: dict[str, int]) -> list[bytes]:
    """Bytes of each token of a byte-level vocabulary, which writes printable bytes
    as themselves and the others, in order, as the characters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(sorted({*range(256)}.difference(plain)))}
    out = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        out[i] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()
    return out


def piece_bytes(piece: str) -> bytes:
    byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
    return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()


@dataclass
class Alignment:
    """Tokens of one text: ids and ends (in bytes) of A and B, ends of the groups, and
    per link its key and end."""

    a: np.ndarray
    a_ends: np.ndarray
    b: np.ndarray
    b_ends: np.ndarray
    group_ends: np.ndarray
    links: np.ndarray
    link_ends: np.ndarray

    def group_texts(self) -> list[str]:
        """Each group as "a1,a2|b1"."""
        a, b = list(map(str, self.a.tolist())), list(map(str, self.b.tolist()))
        to_a = (np.searchsorted(self.a_ends, self.group_ends) + 1).tolist()
        to_b = (np.searchsorted(self.b_ends, self.group_ends) + 1).tolist()
        return [f"{a[i] if j - i == 1 else ','.join(a[i:j])}|{b[k] if m - k == 1 else ','.join(b[k:m])}"
                for i, j, k, m in zip([0, *to_a], to_a, [0, *to_b], to_b, strict=False)]


class Aligner:
    def __init__(self, definition: str, model: bytes):
        self.a = Tokenizer.from_str(definition)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.b = SentencePieceProcessor(model_proto=model)
        self.a_bytes = byte_level_bytes(self.a.get_vocab())
        self.b_bytes = [piece_bytes(self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, t)), np.int64) for t in (self.a_bytes, self.b_bytes))

    def align(self, text: str) -> Alignment | None:
        """None if the tokens of either don't make up a space and the text."""
        spaced = " " + text
        a = self.a.encode_batch_fast([spaced], add_special_tokens=False)[0].ids
        b, raw = self.b.encode(text, num_threads=1), spaced.encode()
        if b"".join(map(self.a_bytes.__getitem__, a)) != raw or b"".join(map(self.b_bytes.__getitem__, b)) != raw:
            return None
        a, b = np.array(a, np.int64), np.array(b, np.int64)
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        # Between two ends of either kind lies the overlap of one A and one B token.
        ends = np.union1d(a_ends, b_ends)
        first, second = (ids[np.searchsorted(e, ends)].astype(np.uint64) for ids, e in ((a, a_ends), (b, b_ends)))
        return Alignment(a, a_ends, b, b_ends, np.intersect1d(a_ends, b_ends, assume_unique=True),
                         (first * SPREAD & LOW) << np.uint64(32) | second, ends)


@lru_cache(maxsize=2)
def aligner(definition: str, model: bytes) -> Aligner:
    return Aligner(definition, model)


class WordRecords:
    """What ``record`` makes of each word's part of an alignment, remembered for about
    ``most`` words and as many before them."""

    def __init__(self, aligner: Aligner, record: Callable[[Alignment, np.ndarray], list], most: int = 150_000):
        self.aligner, self.record, self.most = aligner, record, most
        self.known: dict[bytes, object] = {}
        self.older: dict[bytes, object] = {}

    def of(self, texts: list[bytes]) -> Iterator[list | None]:
        """Per text the records of its parts, in order; None without tokens."""
        split = [t.split(b" ") for t in texts]
        if len(self.known) > self.most:
            self.known, self.older = {}, self.known
        new = set().union(*split).difference(self.known)
        for word in new & self.older.keys():
            self.known[word] = self.older[word]
        words = b" ".join(w for w in new.difference(self.older) if 0 < len(w) <= 100).decode().split(" ")
        # White space at the end of a word would belong together with the space.
        self._learn([w for w in words if w and not w[0].isspace() and not w[-1].isspace()])
        for text, words in zip(texts, split, strict=True):
            try:
                yield list(map(self.known.__getitem__, words))
            except KeyError:
                whole = self.aligner.align(text.decode()) if text else None
                yield whole and self.record(whole, np.array([len(text) + 1]))

    def _learn(self, words: list[str], at_once: int = 20_000) -> None:
        for at in range(0, len(words), at_once):
            part = words[at:at + at_once]
            found = self.aligner.align(" ".join(part))
            raw = [w.encode() for w in part]
            if found:
                self.known.update(zip(raw, self.record(found, np.cumsum([len(w) + 1 for w in raw])), strict=True))
            elif len(part) > 1:  # look for the words whose tokens differ from their text; these stay unknown
                self._learn(part, len(part) // 2 + len(part) % 2)


def pair_keys(found: Alignment, ends: np.ndarray) -> list[bytes]:
    """The links' keys in each part that ends at ``ends``."""
    packed, to = found.links.tobytes(), ((np.searchsorted(found.link_ends, ends) + 1) * 8).tolist()
    return [packed[i:j] for i, j in zip([0, *to], to, strict=False)]


class PairCounts:
    """In how many documents each pair of ids is linked; files in the shared folder,
    mapped by the tasks.  ``paths``: bucket to the files of its hash and its counts."""

    def __init__(self, paths: dict[int, tuple[str, str]]):
        self.paths = paths
        self.open: dict[int, tuple] = {}

    def __getstate__(self) -> dict:
        return {"paths": self.paths, "open": {}}

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each pair's count, and whether it is the highest of its A id."""
        counts, best = np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        buckets = (keys >> np.uint64(64 - BITS)).astype(np.int64)
        order = np.argsort(buckets, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1):
            bucket = int(buckets[rows[0]]) if len(rows) else -1
            if bucket in self.paths:
                if bucket not in self.open:
                    hashed, counted = self.paths[bucket]
                    self.open[bucket] = *read_hash(hashed), map_file(counted).view(np.int64).reshape(2, -1)
                numbers, stored, (count, top) = self.open[bucket]
                at = numbers.find(keys[rows])
                there = (at >= 0) & (stored[at] == keys[rows])
                counts[rows[there]], best[rows[there]] = count[at[there]], top[at[there]] == count[at[there]]
        return counts, best


def write_hash(folder: str, keys: np.ndarray) -> str:
    """A bucket's perfect hash, and its keys in the order of their numbers."""
    numbers = PerfectHash.build(keys)
    ordered = np.empty_like(keys)
    ordered[numbers.find(keys)] = keys
    return write_file(folder, [np.array([len(numbers.levels)], np.int64), numbers.levels, numbers.words, ordered])


def read_hash(path: str) -> tuple[PerfectHash, np.ndarray]:
    data = map_file(path).view(np.int64)
    levels = data[1:1 + data[0]]
    words = data[1 + data[0]:].view(np.uint64)
    return PerfectHash(levels, words[:levels[-1]]), words[levels[-1]:]


def merge_parts(parts: DataFrame, n_parts: int, merge: Callable[[int, list[bytes]], bytes]) -> DataFrame:
    """One row per bucket: ``merge`` of its payloads, at most ``FAN_IN`` at a time."""
    def together(key, table):
        payload = merge(key[0].as_py(), table.column("payload").to_pylist())
        return pa.table({"bucket": pa.array([key[0].as_py()], pa.int32()), "part": pa.array([key[1].as_py()], pa.int64()),
                         "payload": pa.array([payload], pa.binary())})

    while True:
        n_parts = -(-n_parts // FAN_IN)
        parts = (parts.withColumn("part", F.floor(F.col("part") / FAN_IN)).groupBy("bucket", "part")
                 .applyInArrow(together, PARTS))
        if n_parts <= 1:
            return parts


def count_pairs(docs: DataFrame, a_path: str, b_path: str) -> PairCounts:
    """Count the documents that link each pair of ids of tokenizer A (JSON file) and
    model B.  Documents without tokens add nothing; repeated rows count each."""
    docs = documents(docs)
    spark = docs.sparkSession
    folder, shared = new_work_dir(spark, "alignment"), share_models(spark, a_path, b_path)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, part = WordRecords(aligner(*shared.value), pair_keys), TaskContext.get().partitionId()
        held, size = [], 0

        def merged() -> tuple[np.ndarray, np.ndarray]:
            return count_sorted(*(np.concatenate(column) for column in zip(*held, strict=True)))

        for _, texts in text_blocks(batches, 2 << 20):
            found = [np.unique(np.frombuffer(b"".join(r), np.uint64)) for r in records.of(texts) if r]
            if found:
                held.append(count_sorted(np.concatenate(found)))
                size += len(held[-1][0])
            if size > RUN_PAIRS:
                held, size = [merged()], 0
        if held:
            keys, counts = merged()
            for batch in pack(keys, BITS, counts.astype(np.int64)):
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.full(len(batch), part)), batch.column(1)],
                                                 ["bucket", "part", "payload"])

    docs.mapInArrow(emit, PARTS).write.parquet(f"{folder}/parts")
    parts = spark.read.schema(PARTS).parquet(f"{folder}/parts")
    n_parts = (parts.agg(F.max("part")).first()[0] or 0) + 1

    def distinct(_, payloads: list[bytes]) -> bytes:
        return np.unique(np.concatenate([np.frombuffer(p, np.uint64) for p in payloads])).tobytes()

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [write_hash(folder, np.frombuffer(p, np.uint64)) for p in batch.column("payload").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("bucket"), pa.array(paths, pa.string())], ["bucket", "path"])

    keys_only = parts.withColumn("payload", F.substring("payload", F.lit(1), (F.octet_length("payload") / 2).cast("int")))
    hashes = dict(merge_parts(keys_only, n_parts, distinct).mapInArrow(save, "bucket int, path string").collect())

    def dense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                numbers, stored = read_hash(hashes[row["bucket"]])
                keys, counts = unpack([row["payload"]], "u8", "i8")
                vector = np.zeros(len(stored), np.int64)
                vector[numbers.find(keys)] = counts
                yield pa.RecordBatch.from_pylist([{**row, "payload": vector.tobytes()}], batch.schema)

    def add(_, payloads: list[bytes]) -> bytes:
        return sum(np.frombuffer(p, np.int64) for p in payloads).tobytes()

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = []
            for bucket, payload in zip(batch.column("bucket").to_pylist(), batch.column("payload").to_pylist(), strict=True):
                counts, (_, stored) = np.frombuffer(payload, np.int64), read_hash(hashes[bucket])
                _, own = np.unique(stored >> np.uint64(32), return_inverse=True)
                top = np.zeros(own.max() + 1, np.int64)
                np.maximum.at(top, own, counts)
                paths.append(write_file(folder, [counts, top[own]]))
            yield pa.RecordBatch.from_arrays([batch.column("bucket"), pa.array(paths, pa.string())], ["bucket", "path"])

    totals = merge_parts(parts.mapInArrow(dense, PARTS), n_parts, add).mapInArrow(finish, "bucket int, path string")
    return PairCounts({bucket: (hashes[bucket], path) for bucket, path in totals.collect()})


def share_models(spark, a_path: str, b_path: str):
    """Both models, read here and sent to the tasks: two small files."""
    with open(a_path, encoding="utf-8") as a, open(b_path, "rb") as b:
        return spark.sparkContext.broadcast((a.read(), b.read()))


def align_documents(docs: DataFrame, a_path: str, b_path: str, counts: PairCounts) -> DataFrame:
    """Per row: doc_id, tokens of A and B, groups (the text cut where tokens of both
    end), links, those whose pair has the highest count of its A id, the sum of the
    links' counts, and the groups as "a1,a2|b1;a3|b2".

    A null or empty text has no tokens, and so has one that either tokenizer
    doesn't give back unchanged: all is zero and the groups are an empty string.
    """
    docs = documents(docs)
    shared = share_models(docs.sparkSession, a_path, b_path)

    def measure(found: Alignment, ends: np.ndarray) -> list[tuple[bytes, str]]:
        """Per part its six figures, packed, and its groups."""
        count, best = counts.find(found.links)
        to = [np.searchsorted(e, ends) + 1 for e in (found.a_ends, found.b_ends, found.group_ends, found.link_ends)]
        sums = [np.diff(np.append(0, np.cumsum(x)[to[3] - 1])) for x in (best, count)]
        figures = np.stack([*(np.diff(t, prepend=0) for t in to), *sums], 1).astype(np.int64).tobytes()
        groups, until = found.group_texts(), to[2].tolist()
        return [(figures[48 * k:48 * k + 48], ";".join(groups[i:j]))
                for k, (i, j) in enumerate(zip([0, *until], until, strict=False))]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = WordRecords(aligner(*shared.value), measure)
        for batch, texts in text_blocks(batches, 2 << 20):
            figures, groups = np.zeros((len(texts), 6), np.int64), []
            for k, parts in enumerate(records.of(texts)):
                packed, own = zip(*parts, strict=True) if parts else ((), ())
                figures[k] = np.frombuffer(b"".join(packed), np.int64).reshape(-1, 6).sum(0)
                groups.append(";".join(own))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, figures.T), pa.array(groups, pa.string())],
                                             [c.split()[0] for c in ALIGNED.split(", ")])

    return docs.mapInArrow(align, ALIGNED)
