"""Judging tags by an index that leaves out what it must not know: a question's own
rows, or everything that came later."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from tagsmith.functions.tags import split_tags, tag_set
from tagsmith.functions.text import is_kept_keyword, keyword, split_on_spaces
from tagsmith.operators import recommend as rec
from tagsmith.operators.history import current_questions


def _history_keywords(title: Column) -> Column:
    return F.filter(F.transform(split_on_spaces(title), keyword), is_kept_keyword)


def own_counts(questions: DataFrame, examined: DataFrame) -> DataFrame:
    """Per request_id a map from tag to what all rows of that question add to the score
    of its current title."""
    rows = questions.where("title IS NOT NULL AND tags IS NOT NULL").select(
        F.col("id").alias("request_id"), _history_keywords(F.col("title")).alias("words"), split_tags(F.col("tags")).alias("pieces"))
    asked = examined.select("request_id", rec.request_keywords(F.col("title")).alias("asked"))
    meets = F.aggregate("asked", F.lit(0).cast("long"), lambda n, k: n + F.size(F.filter("words", lambda w: w == k)))
    return (rows.join(asked, "request_id").select("request_id", meets.alias("n"), F.explode("pieces").alias("tag"))
            .groupBy("request_id", "tag").agg(F.sum("n").alias("n")).where("n > 0")
            .groupBy("request_id").agg(F.map_from_entries(F.collect_list(F.struct("tag", "n"))).alias("own")))


def review_tags(questions: DataFrame, counts: DataFrame, k: int = rec.TOP_K) -> DataFrame:
    """Current questions whose recommended tags are all missing from their own, judged
    by the index ``counts`` over ``questions`` without the question's own rows.

    Columns: id, title, tags, suggested, own_score (the best of its own tags) and
    suggested_score.
    """
    examined = (current_questions(questions, ("title", "tags"))
                .select(F.col("id").alias("request_id"), "title", F.array_sort(tag_set(F.col("tags"))).alias("tags"))
                .where(F.col("title").isNotNull() & (F.size("tags") >= 1)))
    # Only tags in ``own`` lose anything, so the best of the others stay the best.
    known = (examined.join(own_counts(questions, examined), "request_id", "left")
             .withColumn("named", F.array_union("tags", F.coalesce(F.map_keys("own"), F.array().cast("array<string>")))))
    others = F.col("score") - F.coalesce(F.try_element_at("own", F.col("tag")), F.lit(0))
    scores = (rec.request_scores(known, counts, k).where("tag IS NOT NULL").join(known, "request_id")
              .withColumn("score", others).where("score > 0")
              .withColumn("is_own", F.array_contains("tags", F.col("tag"))))
    order = Window.partitionBy("request_id").orderBy(F.desc("score"), "tag")
    best = scores.withColumn("rank", F.row_number().over(order)).where((F.col("rank") <= k) | F.col("is_own"))
    suggested = F.col("rank") <= k
    return (best.groupBy("request_id")
            .agg(F.first("title").alias("title"), F.first("tags").alias("tags"),
                 F.array_sort(F.collect_list(F.when(suggested, F.col("tag")))).alias("suggested"),
                 F.coalesce(F.max(F.when(F.col("is_own"), F.col("score"))), F.lit(0)).alias("own_score"),
                 F.max("score").alias("suggested_score"), F.max(suggested & F.col("is_own")).alias("fits"))
            .where("NOT fits").select(F.col("request_id").alias("id"), "title", "tags", "suggested", "own_score",
                                      "suggested_score"))


PERIOD_ROWS = 100_000  # history rows of one task
CELLS = 1 << 25  # counts that one task holds, 256 MB


def _scorer_in_order(k: int):
    """The k best tags of one task's titles, which come in order of time among the
    rows that are counted.

    Everything it needs is defined inside it, so the function travels to the
    Python workers by value.
    """
    def starts(lists: pa.Array) -> np.ndarray:
        return np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)))

    def places(lists: pa.Array, values: pa.Array) -> np.ndarray:
        return pc.fill_null(pc.index_in(lists.flatten(), values), -1).to_numpy(zero_copy_only=False)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if len(b)]
        if not batches:
            return
        rows = pa.Table.from_batches(batches).combine_chunks().to_batches()[0]
        words, tags = rows.column("words"), rows.column("tags")
        is_title = pc.is_null(tags)
        known, names = pc.unique(words.filter(is_title).flatten()), pc.unique(tags.flatten())
        names = names.take(pc.sort_indices(names))
        word, tag, n = places(words, known), places(tags, names), rows.column("cnts").flatten().to_numpy(zero_copy_only=False)
        w, t = starts(words), starts(tags)
        counts, found = np.zeros((len(known), len(names)), np.int64), []
        for i, asks in enumerate(is_title.to_pylist()):
            own = word[w[i]:w[i + 1]]
            if not asks:
                np.add.at(counts, (own[own >= 0, None], tag[t[i]:t[i + 1]]), n[t[i]:t[i + 1]])
                continue
            total = counts[own].sum(0)
            for _ in range(min(k, len(names))):
                best = total.argmax()  # of equal scores the first tag
                if not total[best]:
                    break
                found.append((i, best, total[best]))
                total[best] = 0
        row, best, total = np.array(found, np.int64).reshape(-1, 3).T
        yield pa.RecordBatch.from_arrays([rows.column("request_id").take(pa.array(row)), names.take(pa.array(best)),
                                          pa.array(total)], ["request_id", "tag", "score"])

    return score


def past_scores(asked: DataFrame, history: DataFrame, k: int = rec.TOP_K, period_rows: int = PERIOD_ROWS,
                cells: int = CELLS) -> DataFrame:
    """request_id, tag and score for ``asked`` (request_id, title, created), from only
    those rows of ``history`` (title, tags, created) that were created before it.
    Only tags that can be among the k best of a title are sure to be there.

    Time is cut into periods.  A task gets the counts of all time before its period
    and goes through the period's rows in order, so matches never become rows of a
    table.  Where keywords and tags are many, each period has several tasks, with
    a part of the tags each.
    """
    spark = asked.sparkSession
    rows = (history.where("title IS NOT NULL AND tags IS NOT NULL AND created IS NOT NULL")
            .select(F.unix_micros("created").alias("at"), _history_keywords(F.col("title")).alias("words"),
                    split_tags(F.col("tags")).alias("tags")))
    n_rows = rows.count()
    n_words, n_tags = (rows.select(F.explode(c).alias("c")).agg(F.approx_count_distinct("c")).first()[0] for c in ("words", "tags"))
    periods = max(4 * spark.sparkContext.defaultParallelism, math.ceil(n_rows / period_rows))
    blocks = max(1, math.ceil(n_words * n_tags / cells))
    ends = rows.approxQuantile("at", [i / periods for i in range(1, periods)], 0.1 / periods)
    ends = F.array(*(F.lit(int(end)) for end in sorted(set(ends)))).cast("array<bigint>")
    period = F.size(F.filter(ends, lambda end: end <= F.col("at"))).alias("period")

    def block(tag: Column) -> Column:
        return F.pmod(F.xxhash64(tag), F.lit(blocks))

    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>")).alias("block")
    counted = (rows.select(period, "tags", F.explode("words").alias("keyword"))
               .select("period", "keyword", F.explode("tags").alias("tag"))
               .groupBy("keyword", "tag", "period").agg(F.count("*").alias("cnt")))
    # A sum holds from the next period to the one in which the pair is met again.
    in_order = Window.partitionBy("keyword", "tag").orderBy("period")
    before = (counted.where(F.col("period") < periods - 1).repartition("keyword")
              .select("keyword", "tag", F.sum("cnt").over(in_order).alias("cnt"), (F.col("period") + 1).alias("since"),
                      F.coalesce(F.lead("period").over(in_order), F.lit(periods - 1)).alias("until"))
              .select("keyword", "tag", "cnt", F.explode(F.sequence("since", "until")).alias("period"))
              .groupBy("keyword", "period", block(F.col("tag")).alias("block"))
              .agg(F.collect_list(F.struct("tag", "cnt")).alias("pairs"))
              .select("period", "block", F.array("keyword").alias("words"), F.col("pairs.tag").alias("tags"),
                      F.col("pairs.cnt").alias("cnts")))
    during = (rows.select("at", period, "words", "tags", every_block)
              .withColumn("tags", F.filter("tags", lambda tag: block(tag) == F.col("block")))
              .withColumn("cnts", F.transform("tags", lambda tag: F.lit(1).cast("bigint"))))
    titles = (asked.where("created IS NOT NULL").withColumn("at", F.unix_micros("created"))
              .select("request_id", "at", period, rec.request_keywords(F.col("title")).alias("words"), every_block))
    # Rows created at the same time as a title come after it.
    dealt = (before.unionByName(during, allowMissingColumns=True).unionByName(titles, allowMissingColumns=True)
             .repartitionById(periods * blocks, (F.col("period") * blocks + F.col("block")).cast("int"))
             .sortWithinPartitions(F.col("at").asc_nulls_first(), F.col("tags").isNotNull()).drop("period", "block", "at"))
    schema = (StructType().add("request_id", asked.schema["request_id"].dataType)
              .add("tag", StringType()).add("score", LongType()))
    return dealt.mapInArrow(_scorer_in_order(k), schema)
