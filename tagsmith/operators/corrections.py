"""Known keywords one edit away from unknown ones.

Two words one edit apart agree once the edited character is left out.  Each word is
therefore listed under the hashes of what is left without each of its characters,
and only words that share an entry are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def edit_keys(word: str, shortened: str, whole: str) -> Column:
    """Hashes under which words one edit apart meet: for a replaced character, its
    place and the rest; for one more or less, the rest of the longer word
    (``shortened``) and the shorter word itself (``whole``)."""
    w, size = F.col(word), F.length(word)
    places = F.when(size > 0, F.sequence(F.lit(1), size)).otherwise(F.array().cast("array<int>"))

    def rest(at: Column) -> Column:
        return F.concat(F.substring(w, F.lit(1), at - 1), F.substring(w, at + 1, size))

    # Any character of a run of equal ones leaves the same rest; the last one counts.
    last = F.filter(places, lambda at: F.substring(w, at, F.lit(1)) != F.substring(w, at + 1, F.lit(1)))
    return F.concat(F.transform(places, lambda at: F.xxhash64(at, rest(at))),
                    F.transform(last, lambda at: F.xxhash64(F.lit(shortened), rest(at))),
                    F.array(F.xxhash64(F.lit(whole), w)))


def correct_keywords(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """For each keyword of ``unknown`` (keyword, occurrences) with a known one (keyword,
    total) one edit apart: the one of the greatest total (ties: the smallest) and how
    many there are.  An edit inserts, removes or replaces one character; the empty
    keyword takes no part."""
    asked = unknown.where("keyword <> ''").select(
        "keyword", "occurrences", F.explode(edit_keys("keyword", "longer", "shorter")).alias("key"))
    listed = known.where("keyword <> ''").select(
        F.struct((-F.col("total")).alias("less"), F.col("keyword").alias("word")).alias("found"),
        F.explode(edit_keys("keyword", "shorter", "longer")).alias("key"))
    pairs = asked.join(listed, "key").where(F.levenshtein("keyword", F.col("found.word"), 1) == 1)
    return (pairs.groupBy("keyword").agg(F.min("found").alias("found"),
                                 F.count("*").alias("candidates"), F.first("occurrences").alias("occurrences"))
            .select("keyword", F.col("found.word").alias("correction"), "candidates", "occurrences"))
