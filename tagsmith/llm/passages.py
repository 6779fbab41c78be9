"""Removing passages that repeat an earlier document, by sorted suffixes.

A byte goes when a 50-byte string covering it also starts in a document with a
smaller id.  Sorting the suffixes of every byte of a corpus would move fifty
times its size, so suffixes start at anchors only: the positions whose 24-byte
hash is the smallest in some 50-byte string.  Equal strings have equal anchors,
so no repeat is missed.

1. Anchors whose 24 bytes occur in two documents or more are counted in Spark
   and kept as a sorted hash array.
2. Each task sorts the suffixes at its shared anchors (50 bytes on from the
   anchor, then the 26 before it read backwards; no 50-byte string around an
   anchor reaches further) into a run, front-coded: each suffix is the length
   it shares with the one before and the rest.  Equal suffixes of a run are
   one entry with the smallest document id, so a passage that a third of the
   corpus shares is one entry per run.
3. The runs of a bucket are merged by a loser tree that knows the prefix every
   loser shares with the last winner and compares only what follows.  The
   shared prefixes of the merged order tell which suffixes agree around their
   anchors and how far.
4. The texts are read once more; each looks up its suffixes and cuts its spans.
   Texts are never shuffled.

Nulls: a null text is empty; rows with a null id count as the last document.
Rows repeating one id are one document and don't remove each other's text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagsmith.llm.arrays import HashArray, build_hash_array
from tagsmith.llm.blocks import (PACKED, bucket_bits, count_sorted, documents, mix, pack, text_blocks,
                                 unpack)
from tagsmith.session import new_work_dir

LENGTH = 50
GRAM = 24
BEFORE = LENGTH - GRAM
SUFFIX = LENGTH + BEFORE
NO_BYTE = 0xFF  # occurs in no UTF-8 text
LAST_ID = np.iinfo(np.int64).max
RUN_SUFFIXES = 400_000
SPANS = "doc_id long, n_bytes long, spans array<struct<start:int,end:int>>, kept binary"


class Joined:
    """The texts of a block as one byte array, a separator after each."""

    def __init__(self, batch: pa.RecordBatch, texts: list[bytes]):
        sep = bytes([NO_BYTE])
        self.data = np.frombuffer(sep * BEFORE + sep.join(texts) + sep * (SUFFIX + 1), np.uint8)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.ends = np.cumsum(sizes + 1) - 1 + BEFORE
        self.starts = self.ends - sizes
        self.ids = batch.column("doc_id").fill_null(LAST_ID).to_numpy(zero_copy_only=False)

    def around(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each position's document, and the bytes it has before and after."""
        doc = np.searchsorted(self.ends, at, "right")
        return doc, np.minimum(BEFORE, at - self.starts[doc]), np.minimum(LENGTH, self.ends[doc] - at)

    def suffixes(self, at: np.ndarray) -> np.ndarray:
        """A row per anchor: the bytes from it on, then those before it backwards;
        what lies outside its document is NO_BYTE."""
        _, before, after = self.around(at)
        view = np.lib.stride_tricks.sliding_window_view(self.data, SUFFIX)[at - BEFORE]
        out = np.empty((len(at), SUFFIX), np.uint8)
        out[:, :LENGTH] = view[:, BEFORE:]
        out[:, LENGTH:] = view[:, BEFORE - 1::-1]
        out[:, :LENGTH][np.arange(LENGTH) >= after[:, None]] = NO_BYTE
        out[:, LENGTH:][np.arange(BEFORE) >= before[:, None]] = NO_BYTE
        return out


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """The smallest or largest of each ``width`` values in a row."""
    span = 1
    while span * 2 <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    return pick(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def anchors(block: Joined, piece: int = 1 << 17) -> np.ndarray:
    """Positions that have the smallest gram hash of a 50-byte string around them."""
    table = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
    data, reach, out = block.data, LENGTH - GRAM + 1, []
    outside = np.sort(np.concatenate([block.ends - k for k in range(LENGTH)] + [
        np.arange(BEFORE), np.arange(block.ends[-1] + 1, len(data))]))
    for at in range(BEFORE, len(data) - SUFFIX, piece):
        low, high = at - BEFORE, min(at + piece, len(data) - SUFFIX) + LENGTH
        grams, span = table[data[low:high]], 1
        wide = None
        for span in (1, 2, 4, 8):
            grams = grams[:-span] * np.uint32(pow(0x9E3779B1, span, 1 << 32)) + grams[span:]
            wide = grams if span == 4 else wide
        grams = grams[:len(grams) - 8] * np.uint32(pow(0x9E3779B1, 8, 1 << 32)) + wide[16:16 + len(grams) - 8]
        grams = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x85EBCA6B) | np.uint32(1)
        least = _sliding(grams, reach, np.minimum)
        crossing = outside[np.searchsorted(outside, low):np.searchsorted(outside, low + len(least))]
        least[crossing - low] = 0  # strings that leave their document have no anchor
        best = _sliding(least, reach, np.maximum)
        out.append(np.flatnonzero(best == grams[BEFORE:BEFORE + len(best)]) + at)
    return np.concatenate(out) if out else np.zeros(0, np.int64)


def gram_keys(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """64-bit hashes of the 24 bytes at each position."""
    words = np.lib.stride_tricks.sliding_window_view(data, GRAM)[at].view(np.uint64)
    return mix(mix(mix(words[:, 0]) + words[:, 1]) + words[:, 2])


def suffix_keys(suffixes: np.ndarray, grams: np.ndarray, bits: int) -> np.ndarray:
    """64-bit hashes of whole suffixes, in the buckets of their anchors."""
    padded = np.zeros((len(suffixes), SUFFIX + 4), np.uint8)
    padded[:, :SUFFIX] = suffixes
    key = grams
    for word in padded.view(np.uint64).T:
        key = mix(key + word)
    low = np.uint64(64 - bits)
    return (grams >> low << low) | (key >> np.uint64(bits))


def _shared_anchors(docs: DataFrame, bits: int, folder: str) -> HashArray:
    """Hashes of the anchors that two documents or more have."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def run() -> Iterator[pa.RecordBatch]:
            keys, documents_with = count_sorted(np.concatenate(held))
            yield from pack(np.repeat(keys, np.minimum(documents_with, 2)), bits)

        for batch, texts in text_blocks(batches):
            block = Joined(batch, texts)
            at = anchors(block)
            ids = block.ids[block.around(at)[0]]
            keys = gram_keys(block.data, at)
            order = np.lexsort((ids, keys))
            keys, ids = keys[order], ids[order]
            new = np.ones(len(keys), bool)
            new[1:] = (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])
            held.append(keys[new])
            size += len(held[-1])
            if size > 10 * RUN_SUFFIXES:
                yield from run()
                held, size = [], 0
        if size:
            yield from run()

    def shared(payloads: list[bytes]) -> tuple:
        keys, times = count_sorted(unpack(payloads, "u8")[0])
        return (keys[times > 1],), []

    return build_hash_array(docs.mapInArrow(emit, PACKED), bits, folder, {"key": "u8"}, shared)


def front_code(suffixes: np.ndarray) -> np.ndarray:
    """Bytes that each sorted suffix shares with the one before."""
    shared = np.zeros(len(suffixes), np.uint8)
    if len(suffixes) > 1:
        differ = suffixes[1:] != suffixes[:-1]
        shared[1:] = np.where(differ.any(1), differ.argmax(1), SUFFIX)
    return shared


def sorted_runs(suffixes: np.ndarray, ids: np.ndarray, grams: np.ndarray, bits: int
                ) -> Iterator[tuple[int, bytes]]:
    """One front-coded run per bucket: the entries' number, shared lengths,
    smallest ids, whether larger ids have the suffix too, and the rest bytes."""
    ends = np.ones((len(suffixes), SUFFIX + 1), np.uint8)  # a last byte, as numpy ignores zeros at the end
    ends[:, :SUFFIX] = suffixes
    order = np.lexsort((ends.view(f"S{SUFFIX + 1}")[:, 0], grams >> np.uint64(64 - bits)))
    suffixes, ids, buckets = suffixes[order], ids[order], (grams >> np.uint64(64 - bits))[order]
    shared = front_code(suffixes)
    first = np.flatnonzero(np.append(True, (shared[1:] < SUFFIX) | (buckets[1:] != buckets[:-1])))
    least, most = np.minimum.reduceat(ids, first), np.maximum.reduceat(ids, first)
    suffixes, buckets = suffixes[first], buckets[first]
    edges = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
    shared = front_code(suffixes)
    shared[edges] = 0
    rest = np.arange(SUFFIX) >= shared[:, None]
    for a, b in zip(edges, np.append(edges[1:], len(buckets)), strict=True):
        yield int(buckets[a]), b"".join((np.int64(b - a).tobytes(), least[a:b].tobytes(),
                                         (most > least)[a:b].tobytes(), shared[a:b].tobytes(),
                                         suffixes[a:b][rest[a:b]].tobytes()))


def read_run(run: bytes) -> Iterator[tuple[int, bytes, int, int]]:
    """(shared length, suffix, smallest id, whether others have it) in order."""
    n = int(np.frombuffer(run, np.int64, 1)[0])
    ids, at = np.frombuffer(run, np.int64, n, 8).tolist(), 8 + 8 * n
    others, shares = run[at:at + n], run[at + n:at + 2 * n]
    at += 2 * n
    suffix = b""
    for doc, more, shared in zip(ids, others, shares, strict=True):
        to = at + SUFFIX - shared
        suffix = suffix[:shared] + run[at:to]
        at = to
        yield shared, suffix, doc, more


def merge_runs(runs: list[bytes]) -> Iterator[tuple[int, bytes, int, int]]:
    """Merge front-coded runs into one order, again with the length that each
    suffix shares with the one before.

    A loser tree: every inner node holds the run that lost there and the prefix
    it shares with the winner.  Against the next suffix of the winning run, the
    one sharing more with the last winner comes first; only at equal lengths are
    bytes compared, from there on.
    """
    sources = [read_run(r) for r in runs]
    width = 1 << max(0, len(sources) - 1).bit_length()
    done = (-1, b"", 0, 0)
    heads = [next(s, done) for s in sources] + [done] * (width - len(sources))
    shares = [h[0] for h in heads]  # with the suffix that each last lost against
    losers = [-1] * width

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's shared length becomes that with the winner."""
        known, other = shares[a], shares[b]
        if known != other:
            return (a, b) if known > other else (b, a)
        if known < 0:
            return a, b
        x, y = heads[a][1][known:], heads[b][1][known:]
        if x == y:
            shares[b] = SUFFIX
            return a, b
        bits = (int.from_bytes(x, "big") ^ int.from_bytes(y, "big")).bit_length()
        after = SUFFIX - (bits + 7) // 8
        if x < y:
            shares[b] = after
            return a, b
        shares[a] = after
        return b, a

    def first(node: int) -> int:
        if node >= width:
            return node - width
        winner, losers[node] = play(first(2 * node), first(2 * node + 1))
        return winner

    winner = first(1)
    while shares[winner] >= 0:
        _, suffix, doc, more = heads[winner]
        yield shares[winner], suffix, doc, more
        heads[winner] = head = next(sources[winner], done)
        shares[winner] = head[0]
        node = (winner + width) >> 1
        while node:
            winner, losers[node] = play(winner, losers[node])
            node >>= 1


def reach_of_repeats(suffixes: np.ndarray, shared: np.ndarray, ids: np.ndarray
                     ) -> tuple[np.ndarray, np.ndarray]:
    """How many bytes before and after its anchor the first document of each
    suffix repeats from earlier documents.

    A string starting ``back`` bytes before the anchor agrees with another if
    the suffixes share ``50 - back`` bytes (a stretch of the sorted order) and
    the ``back`` bytes before the anchor are equal too.
    """
    before, after = np.zeros(len(ids), np.uint8), np.zeros(len(ids), np.uint8)
    group = np.cumsum(shared < GRAM)
    rows = np.flatnonzero(np.bincount(group)[group] > 1)
    if not len(rows):
        return before, after
    cut, ids, texts = shared[rows].copy(), ids[rows], suffixes[rows]
    cut[np.flatnonzero(np.diff(group[rows])) + 1] = 0
    has_before = (texts[:, LENGTH:] != NO_BYTE).sum(1)
    has_after = (texts[:, :LENGTH] != NO_BYTE).sum(1)
    left = np.zeros(len(rows), np.uint64)
    for back in range(BEFORE + 1):
        if back:
            left = mix(left + texts[:, LENGTH + back - 1] + np.uint64(1))
        stretch = np.cumsum(cut < LENGTH - back).astype(np.uint64)
        key = mix(stretch) + left
        order = np.argsort(key, kind="stable")
        starts = np.flatnonzero(np.append(True, key[order][1:] != key[order][:-1]))
        least = np.repeat(np.minimum.reduceat(ids[order], starts), np.diff(np.append(starts, len(order))))
        hit = order[least < ids[order]]
        hit = rows[hit[(has_before[hit] >= back) & (has_after[hit] >= LENGTH - back)]]
        before[hit] = back
        after[hit] = np.maximum(after[hit], LENGTH - back)
    return before, after


def _repeats(docs: DataFrame, anchored: HashArray, bits: int, folder: str) -> HashArray:
    """For each suffix at a shared anchor that some document must cut: its first
    document and how far that one repeats others."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def run() -> Iterator[pa.RecordBatch]:
            for bucket, payload in sorted_runs(*map(np.concatenate, zip(*held, strict=True)), bits):
                yield pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()), pa.array([payload], pa.binary())],
                                                 ["bucket", "payload"])

        for batch, texts in text_blocks(batches):
            block = Joined(batch, texts)
            at = anchors(block)
            grams = gram_keys(block.data, at)
            known = anchored.find(grams) >= 0
            at, grams = at[known], grams[known]
            if len(at):
                held.append((block.suffixes(at), block.ids[block.around(at)[0]], grams))
                size += len(at)
            if size > RUN_SUFFIXES:
                yield from run()
                held, size = [], 0
        if size:
            yield from run()

    def merged(runs: list[bytes]) -> tuple:
        shared, texts, ids, others = [], [], [], []
        for share, suffix, doc, more in merge_runs(runs):
            if share == SUFFIX and ids:
                others[-1] |= more | (doc != ids[-1])
                ids[-1] = min(ids[-1], doc)
            else:
                shared.append(share)
                texts.append(suffix)
                ids.append(doc)
                others.append(more)
        suffixes = np.frombuffer(b"".join(texts), np.uint8).reshape(-1, SUFFIX)
        ids = np.array(ids, np.int64)
        before, after = reach_of_repeats(suffixes, np.array(shared, np.uint8), ids)
        keys = suffix_keys(suffixes, gram_keys(suffixes.reshape(-1), np.arange(len(ids)) * SUFFIX), bits)
        rows = np.flatnonzero((np.array(others, np.uint8) > 0) | (after > 0))
        rows = rows[np.argsort(keys[rows])]
        return (keys[rows], ids[rows], before[rows], after[rows]), []

    return build_hash_array(docs.mapInArrow(emit, PACKED), bits, folder,
                            {"key": "u8", "doc": "i8", "before": "u1", "after": "u1"}, merged)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Cut from every document the 50-byte strings that start in earlier ones.

    Returns doc_id, n_bytes (of the whole text), spans (the removed byte ranges,
    in order and apart from each other) and kept (the other bytes; binary, as a
    cut can fall inside a character).
    """
    docs = documents(docs)
    folder = new_work_dir(docs.sparkSession, "passages")
    bits = bucket_bits(docs)
    anchored = _shared_anchors(docs, bits, folder)
    repeats = _repeats(docs, anchored, bits, folder)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            block = Joined(batch, texts)
            at = anchors(block)
            grams = gram_keys(block.data, at)
            known = anchored.find(grams) >= 0
            at, grams = at[known], grams[known]
            found = repeats.find(suffix_keys(block.suffixes(at), grams, bits))
            at, found = at[found >= 0], found[found >= 0]
            doc, before, after = block.around(at)
            first = block.ids[doc] == repeats.take("doc", found)
            before = np.where(first, repeats.take("before", found), before)
            after = np.where(first, repeats.take("after", found), after)
            real = before.astype(int) + after >= LENGTH
            edge = np.zeros(len(block.data) + 1, np.int32)
            np.add.at(edge, at[real] - before[real], 1)
            np.add.at(edge, at[real] + after[real], -1)
            gone = (np.cumsum(edge) > 0).astype(np.int8)
            change = np.diff(gone, prepend=np.int8(0))
            starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
            owner = np.searchsorted(starts, np.append(block.starts, len(gone)))
            origin = np.repeat(block.starts, np.diff(owner))
            spans = pa.ListArray.from_arrays(pa.array(owner, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(starts - origin, pa.int32()), pa.array(ends - origin, pa.int32())], ["start", "end"]))
            stay = gone[:-1] == 0
            kept = [block.data[a:b][stay[a:b]].tobytes() if owner[i + 1] > owner[i] else texts[i]
                    for i, (a, b) in enumerate(zip(block.starts, block.ends, strict=True))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(block.ends - block.starts, pa.int64()), spans,
                 pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    return docs.mapInArrow(cut, SPANS)
