"""Near-duplicate documents by SimHash fingerprints.

Fingerprints of 64 bits link when they differ in at most four.  Five segments lie
in a ring.  By the pigeonring principle two linked fingerprints have a segment
from which the differences, summed up over one, two, three and more segments in
a row, stay within 4/5 of the segments counted: none in the first, at most one
in the first two, two in three, three in four.  So candidates agree in one whole
segment and in the next but for one bit, about 26 bits, which an equality join
finds; the rest of the chain and the full distance are checked inside the join.

Equal fingerprints are one node, so copies make no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tagsmith.llm.blocks import documents, text_blocks
from tagsmith.operators.graph import connected_components
from tagsmith.session import cut_lineage

WORDS = 4
MOST_BITS = 4
SEED = 42
SEGMENTS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))  # first bit, width; one more than MOST_BITS


def fingerprint(text: bytes, words_in_shingle: int = WORDS) -> int:
    """A bit is 1 if more than half of the shingles' hashes have it.  Fewer
    words than a shingle has are one shingle; no words: 0."""
    words = text.lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    n = max(1, len(words) - words_in_shingle + 1)
    shingles = zip(*(words[k:] for k in range(min(words_in_shingle, len(words)))), strict=False)
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), ">u8", n)
    ones = sum(np.unpackbits(hashes[at:at + 65536].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
               for at in range(0, n, 65536))
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, words_in_shingle: int = WORDS) -> DataFrame:
    """doc_id and fingerprint (long) of every row."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([fingerprint(t, words_in_shingle) for t in texts], pa.int64())],
                ["doc_id", "fingerprint"])

    return documents(docs).mapInArrow(hashed, "doc_id long, fingerprint long")


def _segment(value: Column, k: int) -> Column:
    first, width = SEGMENTS[k % len(SEGMENTS)]
    return F.shiftrightunsigned(value, first).bitwiseAND(F.lit((1 << width) - 1))


def _mask(k: int, segments: int) -> int:
    bits = sum(((1 << w) - 1) << at for at, w in (SEGMENTS[(k + j) % len(SEGMENTS)] for j in range(segments)))
    return bits - (1 << 64) if bits >> 63 else bits


def linked_fingerprints(distinct: DataFrame) -> DataFrame:
    """Pairs (src, dst) of distinct fingerprints that differ in at most four bits."""
    value, ring = F.col("fingerprint"), range(len(SEGMENTS))

    def key(k: int, flip: int | None = None) -> Column:
        second = _segment(value, k + 1)
        if flip is not None:
            second = second.bitwiseXOR(F.lit(1 << flip))
        return F.lit(k << 26) + F.shiftleft(_segment(value, k), 13) + second

    held = distinct.select(value.alias("src"), F.explode(F.array(*(key(k) for k in ring))).alias("key"))
    sought = distinct.select(value.alias("dst"), F.explode(F.array(*(
        key(k, flip) for k in ring for flip in (None, *range(SEGMENTS[(k + 1) % len(SEGMENTS)][1]))))).alias("key"))
    apart, start = F.col("src").bitwiseXOR(F.col("dst")), F.shiftright(F.col("key"), 26) + 1

    def within(segments: int) -> Column:
        masks = F.array(*(F.lit(_mask(k, segments)) for k in ring))
        return F.bit_count(apart.bitwiseAND(F.element_at(masks, start.cast("int")))) <= segments - 1

    return (held.join(sought.hint("merge"), "key").where(F.col("src") < F.col("dst")).where(within(3)).where(within(4))
            .where(F.bit_count(apart) <= MOST_BITS).select("src", "dst").distinct())


def near_duplicates(docs: DataFrame, words_in_shingle: int = WORDS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id
    that links lead to, itself included.

    Texts without words have fingerprint zero and link like any other.  Rows
    with a null id take part; a component of such rows alone has a null id.

    All joined tables grow with the documents, so none is broadcast through the driver.
    """
    hashed = cut_lineage(fingerprints(docs, words_in_shingle))
    nodes = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    parts = connected_components(linked_fingerprints(nodes.select("fingerprint")))
    nodes = (nodes.join(parts.hint("merge"), nodes.fingerprint == parts.node, "left")
             .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("part")))
    firsts = nodes.groupBy("part").agg(F.min("first").alias("component_id"))
    known = nodes.join(firsts.hint("merge"), "part").select("fingerprint", "component_id")
    return hashed.join(known.hint("merge"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
