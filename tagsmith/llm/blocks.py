"""Moving texts and numeric arrays between Spark and numpy in bounded pieces.

``documents`` is the view of a table that every operator works on: an id and
a text, whatever else the table holds.  Operators that count millions of small
keys exchange them as packed arrays, one binary value per (bucket, run), which
costs a tenth of one row per key.
"""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES = str(8 << 20)
PACKED = "bucket int, payload binary"
_shared: dict[str, tempfile.TemporaryDirectory] = {}  # by application; executors fetch from it


def share_code(spark: SparkSession) -> None:
    """Send this package's modules to the executors, once per application, so
    that tasks can import them wherever the driver was started.  Batches for
    Python workers are bounded by bytes, as texts can be long."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    context, package = spark.sparkContext, Path(__file__).resolve().parents[1]
    if context.applicationId in _shared:
        return
    folder = _shared[context.applicationId] = tempfile.TemporaryDirectory()
    with zipfile.ZipFile(f"{folder.name}/{package.name}.zip", "w") as archive:
        for module in package.rglob("*.py"):
            archive.write(module, module.relative_to(package.parent))
    context.addPyFile(archive.filename)


def documents(docs: DataFrame) -> DataFrame:
    """(doc_id long, text string) of a document table; a null text is empty.
    Other columns, whatever their names, are left out."""
    share_code(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def text_blocks(batches: Iterator[pa.RecordBatch], max_bytes: int = 8 << 20
                ) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the incoming batches with their texts as UTF-8 bytes, each of
    about ``max_bytes`` of text or one longer document."""
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        ends = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1 + texts.offset)[texts.offset:]
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(ends, int(ends[at]) + max_bytes, "right")) - 1)
            to = min(to, len(texts))
            yield batch.slice(at, to - at), texts.slice(at, to - at).to_pylist()
            at = to


def mix(keys: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit keys."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def unmix(keys: np.ndarray) -> np.ndarray:
    """The keys that ``mix`` scrambled."""
    for shift, factor in ((31, 0x94D049BB133111EB), (27, 0xBF58476D1CE4E5B9), (30, 1)):
        keys = keys ^ (keys >> np.uint64(shift)) ^ (keys >> np.uint64(2 * shift))
        keys = keys * np.uint64(pow(factor, -1, 1 << 64))
    return keys


def bucket_bits(docs: DataFrame, bytes_per_bucket: int = 8 << 20) -> int:
    """Bits of a key that name its bucket, so that the work on one bucket stays
    the same size however large the corpus is (at least 64 buckets)."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(6, int(total // bytes_per_bucket).bit_length())


def joined(*columns: np.ndarray) -> bytes:
    return b"".join(c.tobytes() for c in columns)


def pack(keys: np.ndarray, bits: int, *columns: np.ndarray, write: Callable[..., bytes] = joined
         ) -> Iterator[pa.RecordBatch]:
    """Packed rows of sorted 64-bit keys with their columns, one per bucket;
    ``write`` makes one payload of a bucket's keys and columns."""
    edges = np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
    edges = np.append(edges, len(keys))
    full = np.flatnonzero(np.diff(edges))
    for part in np.array_split(full, len(full) // 64 + 1):
        rows = [write(*(c[edges[b]:edges[b + 1]] for c in (keys, *columns))) for b in part]
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(rows, pa.binary())],
                                         ["bucket", "payload"])


def unpack(payloads: list[bytes], *types: str) -> list[np.ndarray]:
    """The arrays of one bucket's packed rows, joined column by column."""
    width = sum(np.dtype(t).itemsize for t in types)
    out = [[] for _ in types]
    for payload in payloads:
        n, at = len(payload) // width, 0
        for column, kind in zip(out, types, strict=True):
            column.append(np.frombuffer(payload, kind, n, at))
            at += n * np.dtype(kind).itemsize
    return [np.concatenate(c) if c else np.zeros(0, t) for c, t in zip(out, types, strict=True)]


def count_sorted(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and how often (or with which total) each occurs."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, int)
    if counts is None:
        return keys[starts], np.diff(np.append(starts, len(keys)))
    return keys[starts], np.add.reduceat(counts, starts) if len(keys) else counts
