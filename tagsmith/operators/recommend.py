"""Top-k tag recommendation for request titles.

score(request, tag) = sum over the request's keyword occurrences of cnt(keyword, tag)
tags(request)       = the k best tags by score (ties: smaller tag), in tag order

The matches of a request with its keywords' index entries are the bulk of
the work: a request holding a common word meets most tags.  So they are never
rows of a table.  The index is dealt by tag into blocks that fit a task, every
task gets one block and some of the requests, adds up their scores in numpy and
returns only what is asked for.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from tagsmith.functions.text import is_kept_keyword, keyword, request_token_array

TOP_K = 3
BLOCK_PAIRS = 2_000_000  # index entries that one task holds, some 100 MB


def tokenize_requests(accepted_requests: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """request_id, pos, keyword for every kept keyword occurrence of each
    accepted request title (repeats kept, pos counted before filtering);
    ``keep`` names request columns to carry along."""
    tokens = accepted_requests.select(
        "request_id", *keep, F.posexplode(request_token_array(F.col("title"))).alias("p", "token"))
    return (tokens.select("request_id", *keep, (F.col("p") + 1).cast("int").alias("pos"),
                          keyword(F.col("token")).alias("keyword"))
            .where(is_kept_keyword(F.col("keyword"))))


def request_keywords(title: Column) -> Column:
    """The kept keywords of a request title, repeats kept, as an array."""
    return F.filter(F.transform(request_token_array(title), keyword), is_kept_keyword)


def lookup_keywords(tokens: DataFrame, counts: DataFrame) -> DataFrame:
    """Each keyword occurrence matched to every (tag, cnt) of its index entry."""
    return (tokens.join(counts, "keyword")
            .select("request_id", "pos", "keyword", "tag", "cnt"))


def _ranked(scores: DataFrame, k: int) -> DataFrame:
    # Null scores (the empty row of a request without matches) sort last.
    w = Window.partitionBy("request_id").orderBy(F.desc("score"), F.asc("tag"))
    return (scores.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k))


def top_k_tags(scores: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k best tags of each request: score descending, then tag
    ascending; exactly min(k, tags) rows even when more tie at the cut."""
    return (_ranked(scores.where(F.col("tag").isNotNull()), k)
            .select("request_id", "rank", "tag", "score"))


def deal(pairs: int, slots: int, block_pairs: int = BLOCK_PAIRS) -> tuple[int, int]:
    """Into how many blocks the index and into how many shares the requests are dealt.

    Every share meets every block, so the requests are copied once for each block and
    the index once for each share.  There are several tasks per slot, so that uneven
    ones even out, and never fewer shares than slots, so that no task gets all requests.
    """
    blocks = max(1, math.ceil(pairs / block_pairs))
    return blocks, max(slots, math.ceil(4 * slots / blocks))


def _scorer(k: int | None, cells: int = 1 << 20):
    """Scores of one task's requests by its block of the index, which comes first.

    Everything it needs is defined inside it, so the function travels to the
    Python workers by value.
    """
    def read_index(entries: list[pa.RecordBatch]):
        table = pa.Table.from_batches(entries).combine_chunks()
        known, pairs, cnt = (table.column(c).combine_chunks() for c in ("keyword", "tags", "cnts"))
        size = pc.list_value_length(pairs).to_numpy(zero_copy_only=False).astype(np.int64)
        tags = pairs.flatten()
        names = pc.unique(tags)
        names = names.take(pc.sort_indices(names))
        return (known, size, np.cumsum(size) - size, names,
                pc.index_in(tags, names).to_numpy(zero_copy_only=False).astype(np.int64),
                pc.fill_null(cnt.flatten(), 0).to_numpy(zero_copy_only=False))

    def add_up(index, row: np.ndarray, word: np.ndarray, rows: int) -> np.ndarray:
        """A row per request and a column per tag, -1 where no keyword meets the tag."""
        _, size, first, names, tag, cnt = index
        total, met = np.zeros(rows * len(names), np.int64), np.zeros(rows * len(names), bool)
        ends, at = np.cumsum(size[word]), 0
        while at < len(word):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] - size[word[at]] + 4 * cells, "right")))
            some = size[word[at:to]]
            entry = np.arange(some.sum()) + np.repeat(first[word[at:to]] - np.cumsum(some) + some, some)
            cell = np.repeat(row[at:to] * len(names), some) + tag[entry]
            np.add.at(total, cell, cnt[entry])
            met[cell] = True
            at = to
        total[~met] = -1
        return total.reshape(rows, len(names))

    def chosen(scores: np.ndarray, named: pa.Array, names: pa.Array):
        """Request, tag and score of the k best and the named tags."""
        rows = np.arange(len(scores))
        if k is None:
            row, tag = np.nonzero(scores >= 0)
            return row, tag, scores[row, tag]
        n_named = pc.fill_null(pc.list_value_length(named), 0).to_numpy(zero_copy_only=False)
        found = []
        for place in range(min(k + int(n_named.max(initial=0)), len(names))):
            tag = scores.argmax(1)  # of equal scores the first tag
            score = scores[rows, tag]
            good = (score >= 0) & (place < k + n_named)
            found.append((rows[good], tag[good], score[good]))
            scores[rows[good], tag[good]] = -1
        tag = pc.fill_null(pc.index_in(named.flatten(), names), -1).to_numpy(zero_copy_only=False)
        row = np.repeat(rows, n_named)[tag >= 0]
        tag = tag[tag >= 0]
        left = scores[row, tag] >= 0
        found.append((row[left], tag[left], scores[row[left], tag[left]]))
        return tuple(np.concatenate(c) for c in zip(*found, strict=True))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, index = [], None
        for batch in batches:
            n_entries = len(batch) - batch.column("keyword").null_count
            if n_entries or not entries:
                entries.append(batch.slice(0, n_entries))
            if n_entries == len(batch):
                continue
            index = index or read_index(entries)
            known, names = index[0], index[3]
            step = max(1, cells // max(1, len(names)))
            for at in range(n_entries, len(batch), step):
                some = batch.slice(at, step)
                words = some.column("words")
                word = pc.fill_null(pc.index_in(words.flatten(), known), -1).to_numpy(zero_copy_only=False)
                row = np.repeat(np.arange(len(some)), pc.list_value_length(words).to_numpy(zero_copy_only=False))
                scores = add_up(index, row[word >= 0], word[word >= 0], len(some))
                none = np.flatnonzero(~(scores >= 0).any(1))
                row, tag, total = chosen(scores, some.column("named"), names)
                ids = some.column("request_id").take(pa.array(np.concatenate((row, none))))
                tags = pa.concat_arrays([names.take(pa.array(tag)), pa.nulls(len(none), pa.string())])
                totals = pa.concat_arrays([pa.array(total, pa.int64()), pa.nulls(len(none), pa.int64())])
                yield pa.RecordBatch.from_arrays([ids, tags, totals], ["request_id", "tag", "score"])

    return score


def request_scores(accepted_requests: DataFrame, counts: DataFrame, k: int | None = None,
                   block_pairs: int = BLOCK_PAIRS) -> DataFrame:
    """Per (request_id, tag): the summed index count over the request's
    keyword occurrences.  Requests without a match have rows with a null tag,
    so later steps see every request without reading them again.

    With ``k``, only tags that can be among the k best of a request are sure to be
    there.  A column ``named`` of the requests (distinct tags) adds these tags, and
    as many more of the best, so that k others are among them.

    A task holds at most about ``block_pairs`` index entries.
    """
    blocks, shares = deal(counts.count(), accepted_requests.sparkSession.sparkContext.defaultParallelism, block_pairs)
    named = F.first("named") if "named" in accepted_requests.columns else F.lit(None).cast("array<string>")
    asked = (accepted_requests.groupBy("request_id")
             .agg(F.flatten(F.collect_list(request_keywords(F.col("title")))).alias("words"), named.alias("named"))
             .select("request_id", "words", "named", F.pmod(F.xxhash64("request_id"), F.lit(shares)).alias("share"),
                     F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")))
    index = (counts.where("keyword IS NOT NULL AND tag IS NOT NULL")
             .groupBy("keyword", F.pmod(F.xxhash64("tag"), F.lit(blocks)).alias("block"))
             .agg(F.collect_list(F.struct("tag", F.coalesce("cnt", F.lit(0)).alias("cnt"))).alias("pairs"))
             .select("keyword", F.col("pairs.tag").alias("tags"), F.col("pairs.cnt").alias("cnts"), "block",
                     F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share")))
    dealt = (index.unionByName(asked, allowMissingColumns=True)
             .repartitionById(blocks * shares, (F.col("block") * shares + F.col("share")).cast("int"))
             .sortWithinPartitions(F.col("keyword").isNull()).drop("block", "share"))
    schema = (StructType().add("request_id", accepted_requests.schema["request_id"].dataType)
              .add("tag", StringType()).add("score", LongType()))
    return dealt.mapInArrow(_scorer(k), schema)


def recommend(accepted_requests: DataFrame, counts: DataFrame, k: int = TOP_K,
              keep: tuple[str, ...] = ()) -> DataFrame:
    """request_id and tags for every accepted request (title column needed),
    plus the request columns named in ``keep``."""
    # The empty row of a request without matches survives the ranking (it
    # sorts last) and collect_list skips its null tag.
    collected = (_ranked(request_scores(accepted_requests, counts, k), k).groupBy("request_id")
                 .agg(F.sort_array(F.collect_list("tag")).alias("tags")))
    others = [c for c in keep if c != "request_id"]
    if not others:
        return collected
    payload = accepted_requests.select("request_id", *others)
    return payload.join(collected, "request_id").select("request_id", *others, "tags")
