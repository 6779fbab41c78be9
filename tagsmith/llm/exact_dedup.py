"""Exact duplicates between a published snapshot of documents and a new batch.

Every snapshot has static binary-fuse filters over its texts' digests: about
nine bits for each, in files that never change.  Tasks map the filters and
screen the digests of a new batch where they are; only digests that pass (real
repeats and one other in 256) are joined with the snapshot's exact buckets, and
there the two texts are compared byte by byte.  Duplicates within a batch are
grouped by digest separately.

Counting is pre-aggregated in the tasks, so a text that a third of all rows
share is one row per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagsmith.llm.arrays import HashArray, build_hash_array
from tagsmith.llm.blocks import PACKED, count_sorted, documents, mix, pack, unpack
from tagsmith.session import cut_lineage, new_work_dir

KEYS_PER_FILTER = 1 << 16
TRAILER = 16  # bytes after the slots: segment length and seed


def _slots(keys: np.ndarray, seed: int, segment: int, segments: int) -> np.ndarray:
    """Each key's three slots, one in each of three segments in a row."""
    hashed = mix(keys + np.uint64(seed))
    first = (hashed >> np.uint64(32)) * np.uint64(segments - 2) >> np.uint64(32)
    within = np.stack([hashed, mix(hashed), mix(mix(hashed))], axis=1) % np.uint64(segment)
    return ((first[:, None] + np.arange(3, dtype=np.uint64)) * np.uint64(segment) + within).astype(np.int64)


def _marks(keys: np.ndarray) -> np.ndarray:
    """The byte that a key's three slots must add up to."""
    return (mix(keys ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(56)).astype(np.uint8)


def build_filter(keys: np.ndarray) -> np.ndarray:
    """A binary-fuse filter of distinct 64-bit keys: one byte for each slot.

    Keys that are alone in a slot are peeled off, layer by layer; filled in
    reverse, each key sets the slot that it had for itself.  Another seed is
    tried if keys remain.
    """
    n = len(keys)
    segment = 1 << max(2, int(np.log(max(n, 2)) / np.log(3.33) + 1.25))
    segments = int(n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(n, 3)))) // segment + 3
    for seed in range(1, 1000):
        slots = _slots(keys, seed, segment, segments)
        uses = np.bincount(slots.ravel(), minlength=segment * segments)
        owner = np.zeros(segment * segments, np.int64)  # sum of the keys' numbers in a slot
        np.add.at(owner, slots.ravel(), np.repeat(np.arange(n), 3))
        layers, left, alone = [], n, np.flatnonzero(uses == 1)
        while len(alone):
            peeled, at = np.unique(owner[alone], return_index=True)
            layers.append((peeled, alone[at]))
            left -= len(peeled)
            touched = slots[peeled].ravel()
            np.subtract.at(uses, touched, 1)
            np.subtract.at(owner, touched, np.repeat(peeled, 3))
            touched = np.unique(touched)
            alone = touched[uses[touched] == 1]
        if not left:
            filled, marks = np.zeros(segment * segments, np.uint8), _marks(keys)
            for peeled, own in reversed(layers):
                filled[own] = marks[peeled] ^ np.bitwise_xor.reduce(filled[slots[peeled]], axis=1)
            return np.concatenate((filled, np.array([segment, seed], np.int64).view(np.uint8)))
    raise ValueError("the keys are not distinct")


def in_filter(filled: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the filter may hold each key; true for all keys it was built of."""
    segment, seed = filled[-TRAILER:].copy().view(np.int64).tolist()
    slots = _slots(keys, seed, segment, (len(filled) - TRAILER) // segment)
    return np.bitwise_xor.reduce(filled[slots], axis=1) == _marks(keys)


class SnapshotFilters:
    """The filters of one snapshot's digests, a file for each bucket."""

    def __init__(self, groups: DataFrame):
        spark = groups.sparkSession
        bits = max(6, int(groups.count() // KEYS_PER_FILTER).bit_length())

        def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from pack(np.sort(digest_keys(batch.column("digest"))), bits)

        def fuse(payloads: list[bytes]) -> tuple:
            return (build_filter(count_sorted(unpack(payloads, "u8")[0])[0]),), []

        self.files: HashArray = build_hash_array(groups.select("digest").mapInArrow(emit, PACKED), bits,
                                                 new_work_dir(spark, "filters"), {"filter": "u1"}, fuse)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        bucket, out = keys >> np.uint64(64 - self.files.bits), np.zeros(len(keys), bool)
        for k, (own, _, _) in enumerate(self.files.shards):
            rows = np.flatnonzero(bucket == own)
            if len(rows):
                out[rows] = in_filter(self.files.column(k, "filter"), keys[rows])
        return out

    def screen(self, rows: DataFrame) -> DataFrame:
        """The rows whose digest may be in the snapshot."""
        def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(self.may_hold(digest_keys(batch.column("digest")))))

        return rows.mapInArrow(passed, rows.schema)


def digest_keys(digests: pa.Array) -> np.ndarray:
    """The first eight bytes of each digest."""
    return np.frombuffer(b"".join(d[:8] for d in digests.to_pylist()), ">u8").astype(np.uint64)


def _groups(rows: DataFrame) -> DataFrame:
    return cut_lineage(rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("n")))


def exact_duplicates(snapshot: DataFrame, batch: DataFrame) -> DataFrame:
    """For every row of both tables: doc_id, keep_id (the largest doc_id with the
    same text), group_size (rows with that text), kept and text_sha256.

    Texts are equal when all their bytes are; a null text is empty.  Rows
    repeating a doc_id with its text count as rows and share one decision; a
    group of null ids alone keeps all its rows.  Either table may be empty.
    """
    def digested(docs: DataFrame) -> DataFrame:
        return documents(docs).withColumn("digest", F.unhex(F.sha2("text", 256)))

    old, new = digested(snapshot), digested(batch)
    old_groups, new_groups = _groups(old.select("doc_id", "digest")), _groups(new.select("doc_id", "digest"))
    hits = SnapshotFilters(old_groups).screen(new_groups)
    pairs = cut_lineage(old_groups.select("digest", F.col("keep_id").alias("old_id"), F.col("n").alias("old_n"))
                        .join(hits.withColumnsRenamed({"keep_id": "new_id", "n": "new_n"}), "digest"))
    # The texts of both sides' representatives, and of no other rows, meet; a
    # group of null ids alone is represented by a null.
    repeated = SnapshotFilters(pairs)

    def texts(rows: DataFrame, side: str, groups: DataFrame) -> DataFrame:
        return (repeated.screen(rows).select("doc_id", "digest", F.col("text").alias(f"{side}_text"))
                .join(groups.withColumnRenamed("digest", "d"),
                      (F.col("digest") == F.col("d")) & F.col("doc_id").eqNullSafe(F.col(f"{side}_id")))
                .drop("doc_id", "d").dropDuplicates(["digest"]))

    old_text, new_text = texts(old, "old", pairs), texts(new, "new", pairs.select("new_id", "digest"))
    same = cut_lineage(old_text.join(new_text.drop("new_id"), "digest").where(F.col("old_text") == F.col("new_text"))
                       .select("digest", F.greatest("old_id", "new_id").alias("all_id"),
                               (F.col("old_n") + F.col("new_n")).alias("all_n")))

    def decided(rows: DataFrame, groups: DataFrame) -> DataFrame:
        groups = groups.join(same, "digest", "left").select(
            "digest", F.coalesce("all_id", "keep_id").alias("keep_id"), F.coalesce("all_n", "n").alias("group_size"))
        return rows.select("doc_id", "digest").join(groups, "digest").select(
            "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"))

    return decided(old, old_groups).unionByName(decided(new, new_groups))
