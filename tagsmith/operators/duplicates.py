"""Questions that repeat an earlier one, by the keywords of their titles.

Questions with equal keyword sets form a class, and only a class's earliest
question is compared with others: the rest repeat that one.  Sets that overlap by
a share t have one of their first keywords in common, rarest first, so only
classes that meet there are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagsmith.functions.text import is_kept_keyword, keyword, split_on_spaces
from tagsmith.session import cut_lineage


def keyword_set(title: Column) -> Column:
    """The distinct non-empty keywords of a title, in order."""
    words = F.transform(split_on_spaces(title), keyword)
    return F.array_sort(F.array_distinct(F.filter(words, lambda w: is_kept_keyword(w) & (w != ""))))


def share_at_least(common: Column, union: Column, percent: int) -> Column:
    return common * 100 >= union * percent  # whole numbers: exactly 80% counts


def mark_duplicates(current: DataFrame, percent: int = 80) -> DataFrame:
    """id, duplicate_of and similarity for each question (id, title, creation_date) with
    an earlier one whose keywords are at least ``percent`` alike (common ones out of
    all): the most similar, and of these the earliest."""
    asked = (current.select("id", F.struct("creation_date", "id").alias("asked"), keyword_set(F.col("title")).alias("words"))
             .where(F.size("words") >= 1))
    classes = cut_lineage(asked.groupBy("words").agg(F.min("asked").alias("first")))
    repeats = (asked.join(classes, "words").where(F.col("asked") > F.col("first"))
               .select("id", F.col("first.id").alias("duplicate_of"), F.lit(1.0).alias("similarity")))

    # Two different sets of n and n + 1 keywords have at most n of n + 1 in common.
    fewest = -(-percent // (100 - percent))
    large = classes.where(F.size("words") >= fewest)
    tokens = large.select("first", F.explode("words").alias("word"))
    rarity = tokens.groupBy("word").agg(F.count("*").alias("n"))
    ranked = tokens.join(rarity, "word").groupBy("first").agg(
        F.array_sort(F.collect_list(F.struct("n", "word"))).alias("ranked"))
    size = F.size("ranked")
    prefix = size - F.ceil(size * percent / 100) + 1
    listed = cut_lineage(ranked.select("first", F.transform("ranked", lambda r: r["word"]).alias("words"),
                                       F.slice("ranked", F.lit(1), prefix.cast("int")).alias("prefix")))
    listed = listed.select("first", "words", F.posexplode("prefix").alias("at", "word"))
    later, earlier = (listed.select(F.col("word"), *(F.col(c).alias(f"{side}_{c}") for c in ("first", "words", "at")))
                      for side in ("later", "earlier"))
    n, m, common = F.size("later_words"), F.size("earlier_words"), F.size(F.array_intersect("later_words", "earlier_words"))
    # What both have from here on bounds what they have in common.
    left = F.least(n - F.col("later_at"), m - F.col("earlier_at"))
    pairs = (later.join(earlier, "word").where((F.col("earlier_first") < F.col("later_first"))
                                               & share_at_least(left, n + m - left, percent))
             .select("later_first", "earlier_first", common.alias("common"), (n + m - common).alias("all"))
             .where(share_at_least(F.col("common"), F.col("all"), percent)))
    best = F.min(F.struct((-F.col("common") / F.col("all")).alias("less"), F.col("earlier_first").alias("first")))
    near = pairs.groupBy("later_first").agg(best.alias("best"))
    return repeats.unionByName(near.select(F.col("later_first.id").alias("id"), F.col("best.first.id").alias("duplicate_of"),
                                           (-F.col("best.less")).alias("similarity")))
