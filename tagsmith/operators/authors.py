"""Which tags authors will use next.

An author's most used tags come first.  Authors with fewer than k get tags that
questions hold together with theirs, and then the most used tags of all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagsmith.functions.tags import tag_set
from tagsmith.operators.history import question_tag_sets, tag_cooccurrence


def split_last_questions(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(earlier, last): every author's last tagged question by creation_date, then id,
    if there is an earlier one, and all other tagged questions with an author."""
    asked = current.where(F.col("owner_user_id").isNotNull() & (F.size(tag_set(F.col("tags"))) >= 1))
    last = (asked.groupBy("owner_user_id").agg(F.max(F.struct("creation_date", "id")).alias("q"), F.count("*").alias("n"))
            .where("n > 1").select("owner_user_id", F.col("q.id").alias("id")))
    return asked.join(last.select("id"), "id", "left_anti"), last


def recommend_for_authors(learned: DataFrame, authors: DataFrame, k: int = 3) -> DataFrame:
    """owner_user_id and up to ``k`` tags, best first, for ``authors`` (owner_user_id),
    from the questions ``learned``."""
    uses = question_tag_sets(learned)
    totals = uses.groupBy("tag").agg(F.count("*").alias("total"))
    own = (uses.join(authors.select("owner_user_id").distinct(), "owner_user_id", "left_semi")
           .groupBy("owner_user_id", "tag").agg(F.count("*").alias("n")))
    few = own.groupBy("owner_user_id").agg(F.count("*").alias("tags")).where(F.col("tags") < k)
    pairs = tag_cooccurrence(learned)
    pairs = pairs.unionByName(pairs.select(F.col("tag_b").alias("tag_a"), F.col("tag_a").alias("tag_b"), "questions"))
    related = (own.join(few, "owner_user_id").join(pairs, F.col("tag") == F.col("tag_a")).join(totals, "tag")
               .groupBy("owner_user_id", F.col("tag_b").alias("tag"))
               .agg(F.sum(F.col("n") * F.col("questions") / F.col("total")).alias("related")))
    most_used = (totals.orderBy(F.desc("total"), "tag").limit(k)
                 .agg(F.collect_list(F.struct("tag", "total")).alias("tags")).scalar())
    popular = few.select("owner_user_id", F.inline(most_used))
    scored = (own.unionByName(related, allowMissingColumns=True).unionByName(popular, allowMissingColumns=True)
              .groupBy("owner_user_id", "tag").agg(*(F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("n", "related", "total"))))
    order = Window.partitionBy("owner_user_id").orderBy(F.desc("n"), F.desc("related"), F.desc("total"), "tag")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).groupBy("owner_user_id")
            .agg(F.array_sort(F.collect_list(F.struct("rank", "tag"))).alias("t"))
            .select("owner_user_id", F.col("t.tag").alias("tags")))
