"""Byte-level BPE: texts to token ids and back, with a published vocabulary.

A text is split by the vocabulary's pattern; each piece is merged on its own.
A segment tree over the piece's byte positions holds the leftmost smallest
pair rank, so a merge costs three updates of logarithmic length and a piece of
any length stays fast.  Short pieces, nearly all of a text, are merged many at a
time: one numpy row holds one piece and its tree.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tagsmith.llm.blocks import documents, text_blocks
from tagsmith.llm.word_ids import ID_TYPES, WordIds, id_column, packed_ids

# The split pattern published with the vocabulary.  Its \s is Unicode white
# space, which Python's own classes widen by four control characters.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPLIT = regex.compile(PATTERN.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\S", r"\P{White_Space}")
                      .replace(r"\s", r"\p{White_Space}"))
LONG_TEXT = 1 << 22


def pieces(text: str) -> Iterator[str]:
    """The text's pieces; a very long text is not held as one list."""
    return SPLIT.findall(text) if len(text) < LONG_TEXT else (m[0] for m in SPLIT.finditer(text))


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 and rank."""
    return {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines())}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: the leftmost pair of smallest rank merges first."""
    if piece in ranks:
        return [ranks[piece]]
    n, get = len(piece), ranks.get
    size = 1 << (n - 1).bit_length()
    none = len(ranks) * size + size
    # Leaf i: rank of the pair that starts at byte i, with i in the low bits.
    tree = [none] * (2 * size)
    for i in range(n - 1):
        rank = get(piece[i:i + 2])
        if rank is not None:
            tree[size + i] = rank * size + i
    for i in range(size - 1, 0, -1):
        tree[i] = min(tree[2 * i], tree[2 * i + 1])
    after, before = list(range(1, n + 1)), list(range(-1, n))

    while tree[1] < none:
        at = tree[1] & (size - 1)
        gone = after[at]
        right = after[at] = after[gone]
        before[right] = at
        # The pairs that the merge changed, as (first byte, end); 0: none is left.
        changed = [(gone, 0), (at, after[right] if right < n else 0)]
        if at:
            changed.append((before[at], right))
        for i, end in changed:
            rank = get(piece[i:end]) if end else None
            node = size + i
            best = tree[node] = none if rank is None else rank * size + i
            while node > 1:
                other = tree[node ^ 1]
                if other < best:
                    best = other
                node >>= 1
                if tree[node] == best:
                    break
                tree[node] = best
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:after[at]]])
        at = after[at]
    return ids


class ShortPieces:
    """Merges many short pieces at once; every row has a segment tree of its own."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.byte = np.array([ranks[bytes([i])] for i in range(256)], np.int64)
        pairs = sorted((ranks[token[:i]] << 32 | ranks[token[i:]], rank) for token, rank in ranks.items()
                       for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks)
        self.pairs, self.merged = np.array(pairs, np.int64).T.copy()
        self.none = 1 << 40

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of neighbours, ``none`` if it is no token."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.merged[at], self.none)

    def merge(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Packed ids of pieces of at most ``width`` bytes, a power of two."""
        n, row = len(pieces), np.arange(width)
        sizes = np.fromiter(map(len, pieces), np.int64, n)
        text = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(n, width)
        # A column more on either side, so that every byte has neighbours: id -1.
        ids = np.full((n, width + 2), -1, np.int64)
        ids[:, 1:-1] = np.where(row < sizes[:, None], self.byte[text], -1)
        after, before = np.tile(np.arange(1, width + 3), (n, 1)), np.tile(np.arange(-1, width + 1), (n, 1))
        tree = np.full((n, 2 * width), self.none * width, np.int64)
        tree[:, width:] = self._rank(ids[:, 1:-1], ids[:, 2:]) * width + row
        for node in range(width - 1, 0, -1):
            tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
        live = np.arange(n)
        while len(live := live[tree[live, 1] < self.none * width]):
            best = tree[live, 1]
            at = best % width + 1
            gone = after[live, at]
            right = after[live, gone]
            left = before[live, at]
            ids[live, at], ids[live, gone] = best // width, -1
            after[live, at], before[live, right] = right, at
            for i, rank in ((gone, self.none), (at, self._rank(ids[live, at], ids[live, right])),
                            (left, self._rank(ids[live, left], ids[live, at]))):
                inner = np.maximum(i, 1)  # the column before the first byte starts no pair
                node = inner + width - 1
                tree[live, node] = np.where(i > 0, rank * width + inner - 1, tree[live, node])
            for i in (gone, at, np.maximum(left, 1)):
                node = i + width - 1
                for _ in range(width.bit_length() - 1):
                    node = node >> 1
                    tree[live, node] = np.minimum(tree[live, 2 * node], tree[live, 2 * node + 1])
        kept = ids[:, 1:-1] >= 0
        packed = ids[:, 1:-1][kept].astype(np.uint32).tobytes()
        ends = [0, *(np.cumsum(kept.sum(1)) * 4).tolist()]
        return [packed[a:b] for a, b in zip(ends, ends[1:], strict=False)]

    def all(self, pieces: list[str], at_once: int = 4_096) -> dict[str, bytes]:
        """Packed ids of each piece."""
        out, rows = {}, {8: [], 16: [], 32: []}
        for piece in pieces:
            raw = piece.encode()
            if raw in self.ranks:
                out[piece] = array("I", [self.ranks[raw]]).tobytes()
            elif len(raw) <= 32:
                rows[8 if len(raw) <= 8 else 16 if len(raw) <= 16 else 32].append((piece, raw))
            else:
                out[piece] = array("I", merge(raw, self.ranks)).tobytes()
        for width, same in rows.items():
            for at in range(0, len(same), at_once):
                texts, raws = zip(*same[at:at + at_once], strict=True)
                out.update(zip(texts, self.merge(raws, width), strict=True))
        return out


@lru_cache(maxsize=2)
def encoder(rank_file: bytes) -> WordIds:
    """The worker's encoder for a vocabulary, with the words that it remembers."""
    short = ShortPieces(read_ranks(rank_file))

    def text_ids(texts: list[str]) -> list[bytes]:
        known = short.all(list({p for t in texts for p in pieces(t)}))
        return [b"".join(map(known.__getitem__, pieces(t))) for t in texts]

    def word_ids(words: list[str]) -> list[bytes]:
        split = [SPLIT.findall(" " + w) for w in words]
        known = short.all(list(set().union(*split)))
        return [known[s[0]] if len(s) == 1 else b"".join(map(known.__getitem__, s)) for s in split]

    return WordIds(word_ids, text_ids)


@lru_cache(maxsize=2)
def _tokens(rank_file: bytes) -> list[bytes]:
    ranks = read_ranks(rank_file)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def encode_texts(docs: DataFrame, rank_path: str, packed: bool = False) -> DataFrame:
    """doc_id and ids, the text's token ids without special tokens: integers or,
    ``packed``, their bytes as little-endian 32-bit numbers.  A null or empty
    text has no ids; repeated rows are encoded each on its own.

    ``rank_path``: the vocabulary, a small file that the driver can read.
    """
    docs = documents(docs)
    with open(rank_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches, 2 << 20):
            ids = id_column(encoder(ranks.value).encode(texts), packed)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])

    return docs.mapInArrow(encode, f"doc_id long, ids {ID_TYPES[packed]}")


def decode_ids(encoded: DataFrame, rank_path: str) -> DataFrame:
    """doc_id, ids and decoded, the bytes that the ids stand for (binary: ids cut
    from a longer text need not end with a whole character)."""
    with open(rank_path, "rb") as file:
        ranks = encoded.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = _tokens(ranks.value).__getitem__
        for batch in batches:
            ids = batch.column("ids")
            texts = [b"".join(map(token, np.frombuffer(i, np.uint32).tolist())) for i in packed_ids(ids)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, pa.array(texts, pa.binary())],
                                             ["doc_id", "ids", "decoded"])

    kind = encoded.schema["ids"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id long, ids {kind}, decoded binary")
