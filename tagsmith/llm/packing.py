"""Packing examples into training sequences of a fixed length.

An example has a prompt, which takes no part in the loss, and a text that does.
A sequence holds examples under three limits at once: its tokens, its segments
(attention stays within each) and its tokens that bear loss.  Examples are
vectors of these three sizes.  One sequence after another is filled with the
example whose vector, as shares of the limits, has the greatest dot product with
the room that is left.

Examples longer than a sequence are cut.  So is one that starts in a gap no whole
example fits in, unless the gap is short.  Examples are dealt by hash to packs of
bounded size, so only the last sequence of each pack has padding to speak of.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagsmith.llm.blocks import share_code, text_blocks
from tagsmith.llm.token_files import encoder

PACK_BYTES = 32 << 20
PACK_ROWS = 50_000
PIECES = "doc_id long, start long, length long, ids binary, n_loss long, doc_tokens long, sequence_id long, offset long"
EXAMPLES = "doc_id long, start long, ids binary, prompt_tokens long, doc_tokens long"


@dataclass(frozen=True)
class Limits:
    """What a sequence may hold.  ``gap``: room of at least so many tokens is filled
    by cutting an example; None never cuts one that fits a sequence."""

    tokens: int = 2048
    segments: int = 1024
    loss_tokens: int = 2048
    gap: int | None = 16

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1 or (self.gap or 1) < 1:
            raise ValueError("limits must be positive")


def encode_examples(docs: DataFrame, tokenizer_path: str, end_id: int, piece: int = 2048) -> DataFrame:
    """Token ids of every document's ``prompt``, if the table has one, and of its
    ``text``, each encoded by itself, with ``end_id`` at the end (see EXAMPLES).
    Documents of more than ``piece`` ids take a row for each such part, so no row
    grows with its text.  Null texts are empty."""
    share_code(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    end, step = np.uint32(end_id).tobytes(), 4 * piece
    prompt = F.col("prompt").cast("string") if "prompt" in docs.columns else F.lit("")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(prompt, F.lit("")).alias("prompt"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches, 2 << 20):
            encode = encoder(shared.value).encode
            prompts = encode([p.encode() for p in batch.column("prompt").to_pylist()])
            rows = [(doc_id, at // 4, ids[at:at + step], len(prompt) // 4, len(ids) // 4)
                    for doc_id, prompt, text in zip(batch.column("doc_id").to_pylist(), prompts, encode(texts), strict=True)
                    for ids in (prompt + text + end,) for at in range(0, len(ids), step)]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (
                pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()), strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids", "prompt_tokens", "doc_tokens"])

    return texts.mapInArrow(encode, EXAMPLES)


def fill_sequences(sizes: np.ndarray, prompts: np.ndarray, limits: Limits) -> np.ndarray:
    """Rows (example, start, length, sequence, offset) for examples of ``sizes``
    tokens, the first ``prompts`` of them without loss.

    Examples of equal size and prompt are one kind, so a step looks at kinds."""
    kinds, kind = np.unique(np.stack((sizes, prompts), 1), axis=0, return_inverse=True)
    order = np.argsort(kind.ravel(), kind="stable")
    waiting = [list(g[::-1]) for g in np.split(order, np.cumsum(np.bincount(kind.ravel(), minlength=len(kinds)))[:-1])]
    length, loss = kinds[:, 0].copy(), kinds[:, 0] - kinds[:, 1]
    left = np.array([len(w) for w in waiting])
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    shares = np.stack((length, np.ones_like(length), loss), 1) / capacity
    out, sequence, rest = [], 0, None  # rest: the example that the last sequence cut, and where it goes on
    while left.any() or rest:
        room, offset = np.array([limits.tokens, limits.segments, limits.loss_tokens]), 0
        while room.all():
            if rest:
                example, start = rest
            else:
                fits = (left > 0) & (length <= room[0]) & (loss <= room[2])
                if fits.any():
                    best = int(np.argmax(np.where(fits, shares @ (room / capacity), -1)))
                elif left.any() and (offset == 0 or (limits.gap and room[0] >= limits.gap)):
                    best = int(np.argmax(np.where(left > 0, length, -1)))  # to be cut
                else:
                    break
                example, start = waiting[best].pop(), 0
                left[best] -= 1
            size, prompt = int(sizes[example]), int(prompts[example])
            n = int(min(size - start, room[0], max(0, prompt - start) + room[2]))
            out.append((example, start, n, sequence, offset))
            room -= n, 1, max(0, start + n - max(start, prompt))
            offset += n
            rest = (example, start + n) if start + n < size else None
            if rest:
                break
        sequence += 1
    return np.array(out, np.int64).reshape(-1, 5)


def pack_examples(examples: DataFrame, limits: Limits) -> DataFrame:
    """Every id of the examples (see EXAMPLES) in exactly one piece, and each piece's
    place: the columns of PIECES, where offset counts without gaps within
    sequence_id.  Reads the examples twice, so they should be a written table.

    Rows repeating an id are packed each on its own; no examples, no pieces.
    """
    share_code(examples.sparkSession)
    total = examples.agg(F.sum(F.octet_length("ids")), F.count("*")).first()
    packs = max(1, (total[0] or 0) // PACK_BYTES, total[1] // PACK_ROWS)
    return _pack(examples, limits, packs)


def _pack(examples: DataFrame, limits: Limits, packs: int) -> DataFrame:
    def pack(key, table):
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending"), ("ids", "ascending")])
        ids = table.column("ids").to_pylist()
        first, tokens, prompt = (table.column(c).to_numpy() for c in ("start", "doc_tokens", "prompt_tokens"))
        sizes = np.fromiter((len(i) // 4 for i in ids), np.int64, len(ids))
        prompts = np.clip(prompt - first, 0, sizes)
        row, start, length, sequence, offset = fill_sequences(sizes, prompts, limits).T
        cut = [ids[r][4 * s:4 * (s + n)] for r, s, n in zip(row.tolist(), start.tolist(), length.tolist(), strict=True)]
        return pa.table({
            "doc_id": table.column("doc_id").take(row), "start": first[row] + start, "length": length,
            "ids": pa.array(cut, pa.binary()), "n_loss": length - np.clip(prompts[row] - start, 0, length),
            "doc_tokens": tokens[row], "sequence_id": (key[0].as_py() << 32) + sequence, "offset": offset})

    spread = F.pmod(F.xxhash64("doc_id", "start"), F.lit(packs)).alias("pack")
    return examples.withColumn("pack", spread).groupBy("pack").applyInArrow(pack, PIECES)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, limits: Limits | None = None) -> DataFrame:
    """Encode documents (doc_id, text and perhaps prompt) and pack them."""
    limits = limits or Limits()
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string"))), F.count("*")).first()
    packs = max(1, (size[0] or 0) // PACK_BYTES, size[1] // PACK_ROWS)  # ids take about as many bytes as their text
    return _pack(encode_examples(docs, tokenizer_path, end_id, limits.tokens), limits, packs)
