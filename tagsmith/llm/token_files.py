"""Token ids in bit-packed files.

Every id takes as many bits as the largest id of the vocabulary needs.  A file:

    header      8 x int64: magic, bits per id, ids per block, ids, documents,
                first byte of the document table, of the block table, blocks
    blocks      packed ids, each block starting at a whole byte
    documents   ids (int64), whether each id is there (bytes), ends (int64)
    block table first byte of each block (int64), and where the last one ends

Any range of ids is read by unpacking only the blocks it touches.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tagsmith.llm.arrays import map_file, write_file
from tagsmith.llm.blocks import documents, text_blocks
from tagsmith.llm.word_ids import ID_TYPES, WordIds, id_column
from tagsmith.session import new_work_dir

MAGIC = 0x544F4B454E424954
HEADER = 8
BLOCK_IDS = 1 << 16
FILE_IDS = 1 << 24
FILES = "part int, number int, path string, n_ids long, n_docs long"


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """The ids' lowest ``bits`` bits, one after another, lowest bit first."""
    each = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=bits, bitorder="little")
    return np.packbits(each, bitorder="little").tobytes()


def unpack_ids(packed: np.ndarray, bits: int, n: int) -> np.ndarray:
    """The first ``n`` ids of a packed block: each is cut from the eight bytes
    that its first bit falls in, all ids at once."""
    padded = np.concatenate((packed, np.zeros(8, np.uint8)))
    first = np.arange(n, dtype=np.int64) * bits
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)[first >> 3].view("<u8")[:, 0]
    return ((words >> (first & 7).astype(np.uint64)) & np.uint64((1 << bits) - 1)).astype(np.uint32)


class TokenFile:
    """Random access to one file."""

    def __init__(self, path: str):
        self.data = map_file(path)
        magic, self.bits, self.block, self.n_ids, n_docs, docs_at, blocks_at, n_blocks = (
            np.frombuffer(self.data, np.int64, HEADER).tolist())
        if magic != MAGIC:
            raise ValueError(f"{path} is no token file")
        self.doc_ids = np.frombuffer(self.data, np.int64, n_docs, docs_at)
        self.has_id = np.frombuffer(self.data, np.uint8, n_docs, docs_at + 8 * n_docs).astype(bool)
        self.ends = np.frombuffer(self.data, np.int64, n_docs, docs_at + 9 * n_docs)
        self.blocks = np.frombuffer(self.data, np.int64, n_blocks + 1, blocks_at)

    def read(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` up to ``end``."""
        if start >= end:
            return np.zeros(0, np.uint32)
        first, last = start // self.block, (end - 1) // self.block
        ids = [unpack_ids(self.data[self.blocks[b]:self.blocks[b + 1]], self.bits,
                          min(self.block, self.n_ids - b * self.block)) for b in range(first, last + 1)]
        return np.concatenate(ids)[start - first * self.block:end - first * self.block]


class TokenFileWriter:
    """Collects documents and writes them as one file."""

    def __init__(self, folder: str, bits: int):
        self.folder, self.bits = folder, bits
        self.blocks, self.rest, self.doc_ids, self.sizes = [], [], [], []
        self.waiting = self.n_ids = 0

    def add(self, doc_id: int | None, packed: bytes) -> None:
        self.doc_ids.append(doc_id)
        self.sizes.append(len(packed) // 4)
        self.rest.append(packed)
        self.n_ids += self.sizes[-1]
        self.waiting += self.sizes[-1]
        if self.waiting >= BLOCK_IDS:
            self._pack(self.waiting // BLOCK_IDS * BLOCK_IDS)

    def _pack(self, n: int) -> None:
        ids = np.frombuffer(b"".join(self.rest), np.uint32)
        self.blocks += [pack_ids(ids[at:min(at + BLOCK_IDS, n)], self.bits) for at in range(0, n, BLOCK_IDS)]
        self.rest, self.waiting = [ids[n:].tobytes()], len(ids) - n

    def close(self) -> tuple[str, int, int]:
        self._pack(self.waiting)
        table = np.cumsum([8 * HEADER] + [len(b) for b in self.blocks])
        n_docs, docs_at = len(self.doc_ids), int(table[-1])
        header = [MAGIC, self.bits, BLOCK_IDS, self.n_ids, n_docs, docs_at, docs_at + 17 * n_docs, len(self.blocks)]
        path = write_file(self.folder, [
            np.array(header, np.int64), *self.blocks, np.array([d or 0 for d in self.doc_ids], np.int64),
            np.array([d is not None for d in self.doc_ids], np.uint8), np.cumsum(self.sizes).astype(np.int64),
            table.astype(np.int64)])
        return path, self.n_ids, n_docs


@lru_cache(maxsize=2)
def encoder(definition: str) -> WordIds:
    """The worker's encoder for a tokenizer definition (JSON).  Strings that
    look like special tokens are ordinary text."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    spaced = np.zeros(tokenizer.get_vocab_size(), bool)
    spaced[[i for token, i in tokenizer.get_vocab().items() if token[0] == "Ġ"]] = True  # the byte-level space

    def text_ids(texts: list[str]) -> list[bytes]:
        return [array("I", tokenizer.encode(t, add_special_tokens=False).ids).tobytes() for t in texts]

    def word_ids(words: list[str], at_once: int = 20_000) -> list[bytes]:
        """Words hold no space, so that each starts where a token has one."""
        out = []
        for at in range(0, len(words), at_once):
            text = " " + " ".join(words[at:at + at_once])
            ids = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            starts = np.append(np.flatnonzero(spaced[ids]), len(ids)) * 4
            packed = ids.tobytes()
            out += [packed[a:b] for a, b in zip(starts.tolist(), starts[1:].tolist(), strict=False)]
        return out

    return WordIds(word_ids, text_ids)


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Encode all documents, ``end_id`` after each, and write them in ascending
    order of doc_id (nulls first; rows repeating an id all stay).  A null text
    is empty.

    Returns the list of files in order: part and number (of the file in its
    part), path, start (ids in the files before), n_ids and n_docs.  Files that
    a repeated or lost task left behind are not in it.
    """
    docs = documents(docs)
    spark = docs.sparkSession
    folder = folder or new_work_dir(spark, "tokens")
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    shared, bits = spark.sparkContext.broadcast(definition), 0
    bits = max(end_id, Tokenizer.from_str(definition).get_vocab_size() - 1).bit_length()
    end = np.uint32(end_id).tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, out = TaskContext.get().partitionId(), 0, TokenFileWriter(folder, bits)

        def done() -> pa.RecordBatch:
            row = (part, number, *out.close())
            return pa.RecordBatch.from_arrays(
                [pa.array([x], t) for x, t in zip(row, (pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64()),
                                                  strict=True)], ["part", "number", "path", "n_ids", "n_docs"])

        for batch, texts in text_blocks(batches, 2 << 20):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder(shared.value).encode(texts), strict=True):
                out.add(doc_id, ids + end)
            if out.n_ids >= FILE_IDS:
                yield done()
                number, out = number + 1, TokenFileWriter(folder, bits)
        if out.doc_ids:
            yield done()

    files = (docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(write, FILES).collect())
    rows, start = [], 0
    for f in sorted(files):
        rows.append((*f, start))
        start += f.n_ids
    return spark.createDataFrame(rows, FILES + ", start long")


def read_token_files(files: DataFrame, packed: bool = False) -> DataFrame:
    """The documents of the listed files: doc_id, start (ids of all documents
    before it) and ids (integers or, ``packed``, little-endian 32-bit numbers)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(), strict=True):
                file = TokenFile(path)
                first = np.concatenate(([0], file.ends))
                at = 0
                while at < len(file.ends):
                    to = max(at + 1, int(np.searchsorted(first, first[at] + (1 << 20), "right")) - 1)
                    ids, ends = file.read(first[at], first[to]), ((first[at:to + 1] - first[at]) * 4).tolist()
                    raw = ids.tobytes()
                    ids = id_column([raw[a:b] for a, b in zip(ends, ends[1:], strict=False)], packed)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(file.doc_ids[at:to], mask=~file.has_id[at:to]), pa.array(first[at:to] + start),
                         ids], ["doc_id", "start", "ids"])
                    at = to

    slots = files.sparkSession.sparkContext.defaultParallelism
    return (files.select("path", "start").repartition(4 * slots, F.col("path"))
            .mapInArrow(read, f"doc_id long, start long, ids {ID_TYPES[packed]}"))
