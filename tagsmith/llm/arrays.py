"""Sorted hash arrays in the shared folder, memory-mapped by the tasks.

A ``HashArray`` is a table too large for a broadcast and read at random: its
64-bit keys are split by their top bits into shards, each one file holding the
sorted keys and then the value columns.  Tasks write the shards under names of
their own and report them; only the files of successful tasks are in the
list, so a repeated or lost task leaves nothing that a reader would see.
Readers map the files, and processes on one machine share the mapped pages.
A folder that is no local or mounted path is read through Arrow into an
unnamed temporary file first.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

SHARD = "bucket int, path string, n long, stats array<long>"
COUNTS = "counts"  # kind of a last column: mostly small numbers, a byte each; larger ones follow in a list
LISTED = 255


def width(kind: str) -> int:
    return 1 if kind == COUNTS else np.dtype(kind).itemsize


def encoded(column: np.ndarray, kind: str) -> list[np.ndarray]:
    """What a file holds of a column."""
    if kind != COUNTS:
        return [np.ascontiguousarray(column, kind)]
    places = np.flatnonzero(column >= LISTED)
    return [np.minimum(column, LISTED).astype("u1"), places.astype("u4"), column[places].astype("f4")]


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    local = re.match(r"(?:file:/*)?(/.*|[^:]*$)", uri)
    if local:
        return fs.LocalFileSystem(), "/" + local[1].lstrip("/") if uri[0] == "/" or ":" in uri else uri
    return fs.FileSystem.from_uri(uri)


def write_file(folder: str, parts: list) -> str:
    """Write the parts, one after another, to a new file of the folder."""
    system, path = file_system(f"{folder}/{uuid.uuid4().hex}")
    system.create_dir(path.rpartition("/")[0], recursive=True)
    with system.open_output_stream(path) as out:
        for part in parts:
            out.write(part)
    return f"{folder}/{path.rpartition('/')[2]}"


@lru_cache(maxsize=4096)
def map_file(uri: str) -> np.ndarray:
    """The bytes of a file, memory-mapped."""
    system, path = file_system(uri)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(path, np.uint8, "r")
    with tempfile.TemporaryFile() as copy, system.open_input_stream(path) as source:
        while piece := source.read(1 << 24):
            copy.write(piece)
        copy.flush()
        return np.memmap(copy, np.uint8, "r")


class HashArray:
    """Keys in ascending order over all shards, found by binary search; the
    position of a key in that order is its index."""

    def __init__(self, bits: int, shards: list[tuple], types: dict[str, str]):
        self.bits, self.types = bits, types
        self.shards = sorted((b, path, n) for b, path, n, _ in shards)
        self.starts = np.cumsum([0] + [s[2] for s in self.shards])
        self.stats = np.sum([s[3] for s in shards if s[3]] or [[0] * 8], axis=0)

    def __len__(self) -> int:
        return int(self.starts[-1])

    def column(self, shard: int, name: str) -> np.ndarray:
        _, path, n = self.shards[shard]
        at = 0
        for column, kind in self.types.items():
            if column == name and kind == COUNTS:
                values = np.frombuffer(map_file(path), "u1", n, at).astype("f4")
                places, larger = self._listed(shard)
                values[places] = larger
                return values
            if column == name:
                return np.frombuffer(map_file(path), kind, n, at)
            at += n * width(kind)
        raise KeyError(name)

    def _listed(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Places, in order, and values of the counts that need more than a byte."""
        _, path, n = self.shards[shard]
        data, at = map_file(path), n * sum(map(width, self.types.values()))
        size = (len(data) - at) // 8
        return np.frombuffer(data, "u4", size, at), np.frombuffer(data, "f4", size, at + 4 * size)

    def _counts(self, shard: int, rows: np.ndarray) -> np.ndarray:
        _, path, n = self.shards[shard]
        at = n * (sum(map(width, self.types.values())) - 1)
        values = np.frombuffer(map_file(path), "u1", n, at)[rows].astype("f4")
        large = np.flatnonzero(values == LISTED)
        if len(large):
            places, larger = self._listed(shard)
            values[large] = larger[np.searchsorted(places, rows[large])]
        return values

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Index of each key, -1 where it is missing."""
        order = np.argsort(keys)
        keys = keys[order]
        found = np.full(len(keys), -1, np.int64)
        lows = np.array([s[0] for s in self.shards], np.uint64) << np.uint64(64 - self.bits)
        edges = np.append(np.searchsorted(keys, lows), len(keys))
        for k, (_, _, n) in enumerate(self.shards):
            part = keys[edges[k]:edges[k + 1]]
            if len(part):
                own = self.column(k, "key")
                at = np.minimum(np.searchsorted(own, part), n - 1)
                found[edges[k]:edges[k + 1]] = np.where(own[at] == part, at + self.starts[k], -1)
        out = np.empty_like(found)
        out[order] = found
        return out

    def take(self, name: str, index: np.ndarray) -> np.ndarray:
        """Values of a column at indexes that exist."""
        counts = self.types[name] == COUNTS
        out = np.empty(len(index), "f4" if counts else self.types[name])
        shard = (np.searchsorted(self.starts, index, "right") - 1).astype(np.min_scalar_type(len(self.shards)))
        order = np.argsort(shard, kind="stable")  # small numbers: takes one pass or two
        edges = np.searchsorted(shard[order], np.arange(len(self.shards) + 1, dtype=shard.dtype))
        for k in np.flatnonzero(np.diff(edges)):
            rows = order[edges[k]:edges[k + 1]]
            at = index[rows] - self.starts[k]
            out[rows] = self._counts(int(k), at) if counts else self.column(int(k), name)[at]
        return out


def build_hash_array(packed: DataFrame, bits: int, folder: str, types: dict[str, str],
                     reduce: Callable[[list[bytes]], tuple]) -> HashArray:
    """Write one shard per bucket of packed rows.  ``reduce`` turns a bucket's
    payloads into its columns, keys first and in order, and a list of counts
    that are summed over all shards.  The list of shards, one short row for
    each, is all that the driver receives."""
    def write(key, table):
        columns, stats = reduce(table.column("payload").to_pylist())
        n, path = len(columns[0]), None
        if n:
            path = write_file(folder, [part for c, t in zip(columns, types.values(), strict=True)
                                       for part in encoded(c, t)])
        return pa.table({"bucket": pa.array([key[0].as_py()], pa.int32()), "path": pa.array([path], pa.string()),
                         "n": pa.array([n], pa.int64()), "stats": pa.array([stats], pa.list_(pa.int64()))})

    shards = packed.groupBy("bucket").applyInArrow(write, SHARD).collect()
    return HashArray(bits, [tuple(s) for s in shards if s.n], types)
