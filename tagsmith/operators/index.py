"""The keyword-to-tag co-occurrence index and reports over it.

cnt(keyword, tag) = sum over history rows of
    (occurrences of keyword in the row's title keywords) x (occurrences of tag in its tags)

Plan shape: one narrow stage explodes titles and tags per row, a partial
aggregate merges (keyword, tag) pairs map-side, and a single shuffle on
(keyword, tag) finishes the counts.  Hot keywords such as
the empty token are merged map-side before they reach the shuffle, so no
task receives more than one row per pair from each map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagsmith.functions.tags import split_tags
from tagsmith.functions.text import is_kept_keyword, keyword, split_on_spaces

def explode_tags(questions: DataFrame) -> DataFrame:
    """One row per '|'-separated tag piece of each history row, as-is.

    Empty pieces and repeats are rows too; a null tags string gives none.
    Columns: id, title, tag, pos (1-based).
    """
    return (questions.select("id", "title", F.posexplode(split_tags(F.col("tags"))).alias("p", "tag"))
            .select("id", "title", "tag", (F.col("p") + 1).cast("int").alias("pos")))


def title_keywords(questions: DataFrame) -> DataFrame:
    """One row per kept keyword occurrence of each history title.

    pos is the token's 1-based position among all tokens (stop words keep
    their slot, so positions are not renumbered).  Columns: id, pos, token,
    keyword.
    """
    tokens = questions.select("id", F.posexplode(split_on_spaces(F.col("title"))).alias("p", "token"))
    return (tokens.select("id", (F.col("p") + 1).cast("int").alias("pos"), "token",
                          keyword(F.col("token")).alias("keyword"))
            .where(is_kept_keyword(F.col("keyword"))))


def keyword_tag_counts(questions: DataFrame) -> DataFrame:
    """Flat (keyword, tag, cnt) counts over every history row as read.

    Rows with a null title or null tags contribute nothing.  Each kept keyword
    occurrence meets each tag occurrence of its row once, so repeated words
    and repeated tags multiply exactly as the definition says; the partial
    aggregate collapses those repeats before the shuffle.
    """
    rows = (questions.where(F.col("title").isNotNull() & F.col("tags").isNotNull())
            .select(split_tags(F.col("tags")).alias("tags"),
                    F.explode(split_on_spaces(F.col("title"))).alias("token")))
    pairs = (rows.select(keyword(F.col("token")).alias("keyword"), "tags")
             .where(is_kept_keyword(F.col("keyword")))
             .select("keyword", F.explode("tags").alias("tag")))
    return pairs.groupBy("keyword", "tag").agg(F.count(F.lit(1)).alias("cnt"))


def keyword_tag_months(rows: DataFrame) -> DataFrame:
    """(keyword, tag, month) for every keyword occurrence meeting every tag
    occurrence of a row that has a ``month`` column, by the index's rules."""
    exploded = rows.select("month", split_tags(F.col("tags")).alias("tags"),
                           F.explode(split_on_spaces(F.col("title"))).alias("token"))
    return (exploded.select("month", keyword(F.col("token")).alias("keyword"), "tags")
            .where(is_kept_keyword(F.col("keyword")))
            .select("month", "keyword", F.explode("tags").alias("tag")))


def nest_counts(counts: DataFrame) -> DataFrame:
    """Flat counts to the nested index: one row per keyword, its (tag, cnt)
    pairs sorted by tag in code-point order.

    The list of a keyword is never truncated; its length is bounded by the
    tag vocabulary, not by the history size.
    """
    return (counts.groupBy("keyword")
            .agg(F.sort_array(F.collect_list(F.struct("tag", "cnt"))).alias("tag_counts")))


def flatten_index(index: DataFrame) -> DataFrame:
    """Nested index back to flat (keyword, tag, cnt) rows."""
    return index.select("keyword", F.inline("tag_counts"))


def build_index(questions: DataFrame) -> DataFrame:
    """The nested keyword index over a question history."""
    return nest_counts(keyword_tag_counts(questions))


def preview_index(index: DataFrame, n: int = 30) -> DataFrame:
    """The first ``n`` index entries by keyword (binary string order).

    A top-n: Spark plans it as TakeOrderedAndProject, keeping n rows per task.
    """
    return index.orderBy("keyword").limit(n)


def keyword_fanout(counts: DataFrame) -> DataFrame:
    """Per keyword: how many tags it meets, its total count and its top tag."""
    return (counts.groupBy("keyword")
            .agg(F.count("tag").alias("n_tags"), F.sum("cnt").cast("bigint").alias("total"),
                 F.min(F.struct((-F.col("cnt")).alias("neg"), F.col("tag"))).alias("best"))
            .select("keyword", "n_tags", "total", F.col("best.tag").alias("top_tag"),
                    (-F.col("best.neg")).alias("top_cnt")))


def top_keywords(counts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` keywords with the largest total count, ranked."""
    totals = counts.groupBy("keyword").agg(F.sum("cnt").cast("bigint").alias("total"))
    top = totals.orderBy(F.desc("total"), F.asc("keyword")).limit(n)
    w = Window.orderBy(F.desc("total"), F.asc("keyword"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "keyword", "total")


def top_keywords_per_tag(counts: DataFrame, k: int = 10) -> DataFrame:
    """For each tag its ``k`` most frequent keywords (cnt desc, keyword asc).

    row_number with a filter lets Spark plan a WindowGroupLimit that keeps
    only k rows per tag before and after the shuffle.
    """
    w = Window.partitionBy("tag").orderBy(F.desc("cnt"), F.asc("keyword"))
    return (counts.select("tag", "keyword", "cnt", F.row_number().over(w).cast("int").alias("rank"))
            .where(F.col("rank") <= k).select("tag", "rank", "keyword", "cnt"))


def keyword_document_frequency(questions: DataFrame) -> DataFrame:
    """Per title keyword: distinct questions using it and total occurrences.

    Occurrences are summed per (keyword, id) first, so the distinct count is
    a plain count after one shuffle and no id set is ever held per keyword.
    """
    per_question = (title_keywords(questions).groupBy("keyword", "id")
                    .agg(F.count(F.lit(1)).alias("occ")))
    return (per_question.groupBy("keyword")
            .agg(F.count("id").alias("questions"), F.sum("occ").cast("bigint").alias("occurrences")))


def keyword_tag_pmi(counts: DataFrame, min_count: int = 5) -> DataFrame:
    """Pointwise mutual information of each (keyword, tag) with cnt >= min_count.

    pmi = ln(cnt * N / (ck * ct)) with N the grand total, ck the keyword's
    total and ct the tag's total.  The marginals come from two aggregates
    joined back on their key; N is a scalar subquery.
    """
    ck = counts.groupBy("keyword").agg(F.sum("cnt").alias("ck"))
    ct = counts.groupBy("tag").agg(F.sum("cnt").alias("ct"))
    n_total = counts.agg(F.sum("cnt").cast("double")).scalar()
    kept = counts.where(F.col("cnt") >= min_count)
    return (kept.join(ck, "keyword").join(ct, "tag")
            .select("keyword", "tag", "cnt",
                    F.log((F.col("cnt").cast("double") * n_total)
                          / (F.col("ck").cast("double") * F.col("ct"))).alias("pmi")))


def merge_counts(base: DataFrame, batch: DataFrame) -> DataFrame:
    """Add the flat counts of a new batch to a base: new pairs are inserted,
    nothing is removed.  Union plus one aggregate, so the merge is a single
    shuffle on (keyword, tag)."""
    return (base.select("keyword", "tag", "cnt").unionByName(batch.select("keyword", "tag", "cnt"))
            .groupBy("keyword", "tag").agg(F.sum("cnt").cast("bigint").alias("cnt")))


def index_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two flat count tables per (keyword, tag): added, removed,
    changed or same."""
    o = old.select("keyword", "tag", F.col("cnt").alias("old_cnt"))
    n = new.select("keyword", "tag", F.col("cnt").alias("new_cnt"))
    j = o.join(n, ["keyword", "tag"], "full_outer")
    change = (F.when(F.col("old_cnt").isNull(), F.lit("added"))
              .when(F.col("new_cnt").isNull(), F.lit("removed"))
              .when(F.col("old_cnt") != F.col("new_cnt"), F.lit("changed"))
              .otherwise(F.lit("same")))
    return j.select("keyword", "tag", "old_cnt", "new_cnt", change.alias("change"))
