"""Grouping the spellings of a word.

Words one edit apart (a character inserted, deleted or replaced) are found from
rotations of the words, each marked with a terminator: "cat$", "at$c", "t$ca",
"$cat".  Turned so that the edited character comes last, two such words agree in
everything before it.  A replacement thus leaves two rotations with one prefix; a
deletion leaves one rotation that is the prefix of another.  Rotations are dealt
by that prefix and sorted, and each group, no larger than the alphabet, is
scanned.  No pair is written: a group adds to each of its words how many others
it is near and which of them is the most frequent.

A word's form is that neighbour, if it is at least twice as frequent; forms lead
on to a root.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagsmith.llm.blocks import documents, text_blocks
from tagsmith.session import cut_lineage

END = "$"  # no word holds it
HELD_WORDS = 500_000
# Byte values in Latin-1: letters A-Z in lower case, other letters kept, all else a space.
LETTERS = bytes(i + 32 if 65 <= i <= 90 else i if 97 <= i <= 122 or i >= 0xC0 else 32 for i in range(256))


def letter_runs(text: bytes) -> list[bytes]:
    """Maximal runs of A-Z, a-z and U+00C0 to U+00FF, A-Z in lower case, as UTF-8."""
    return text.decode().encode("latin-1", "replace").translate(LETTERS).decode("latin-1").encode().split()


def count_words(docs: DataFrame) -> DataFrame:
    """word and n, its occurrences in the whole texts of ``docs`` (null: none)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            found = pa.RecordBatch.from_arrays([pa.array(list(held), pa.binary()).cast(pa.string()),
                                                pa.array(list(held.values()), pa.int64())], ["word", "n"])
            held.clear()
            return found

        for _, texts in text_blocks(batches):
            for text in texts:
                held.update(letter_runs(text))
            if len(held) > HELD_WORDS:
                yield rows()
        yield rows()

    return (documents(docs).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def rotations(words: DataFrame) -> DataFrame:
    """Every rotation of each marked word twice: as a prefix that other words may
    continue (``last`` empty), and cut before its last character."""
    size = F.length("word")

    def turned(at: Column, skip: int) -> Column:
        return F.concat(F.substring("word", at + 1 + skip, size), F.lit(END), F.substring("word", F.lit(1), at))

    whole = F.transform(F.sequence(F.lit(0), size), lambda at: F.struct(turned(at, 0).alias("prefix"), F.lit("").alias("last")))
    cut = F.transform(F.sequence(F.lit(0), size - 1), lambda at: F.struct(
        turned(at, 1).alias("prefix"), F.substring("word", at + 1, F.lit(1)).alias("last")))
    return words.select("n", F.inline(F.concat(whole, cut)))


def near_words(words: DataFrame) -> DataFrame:
    """word, n_near (words one edit away) and best (the most frequent of them, ties
    going to the smaller: less, its count below zero, and word), for words (word,
    n) that have any."""
    cut = F.col("last") != ""
    # A letter deleted from a run of equal ones leaves the same word wherever it was; the run's last one counts.
    indel = cut & ~F.startswith("prefix", "last")
    halves = F.split("prefix", F.lit("[$]"), 2)
    rows = rotations(words).withColumn("own", F.struct(
        (-F.col("n")).alias("less"), F.concat(halves[1], F.col("last"), halves[0]).alias("word")))
    group = Window.partitionBy("prefix")
    before = group.orderBy("last").rowsBetween(Window.unboundedPreceding, -1)
    after = group.orderBy(F.desc("last")).rowsBetween(Window.unboundedPreceding, -1)
    found = (rows.withColumn("together", F.count("*").over(group)).where("together > 1")
             .withColumn("cuts", F.count(F.when(cut, 1)).over(group))
             .withColumn("indels", F.count(F.when(indel, 1)).over(group))
             .withColumn("longer", F.min(F.when(indel, F.col("own"))).over(group))
             .withColumn("shorter", F.min(F.when(~cut, F.col("own"))).over(group))
             .withColumn("same", F.least(F.min(F.when(cut, F.col("own"))).over(before),
                                         F.min(F.when(cut, F.col("own"))).over(after))))
    has_shorter = indel & F.col("shorter").isNotNull()
    near = F.when(cut, F.col("cuts") - 1 + has_shorter.cast("long")).otherwise(F.col("indels"))
    best = F.when(cut, F.least("same", F.when(has_shorter, F.col("shorter")))).otherwise(F.col("longer"))
    return (found.select(F.col("own.word").alias("word"), near.alias("near"), best.alias("best")).where("near > 0")
            .groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best")))


def roots(forms: DataFrame) -> DataFrame:
    """word and root for pairs (word, form): where following the forms ends.  Each
    round doubles the steps taken, so there are few."""
    reached = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = reached.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        longer = cut_lineage(longer)
        reached = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return reached


def group_spellings(counts: DataFrame, shortest: int = 5, least: int = 3, ratio: float = 2) -> DataFrame:
    """Per word of ``counts`` (word, n) with at least ``shortest`` characters and
    ``least`` occurrences: n, n_near, form (the most frequent word one edit away, if
    ``ratio`` times as frequent; else null) with form_n, and root, the word itself
    if it has no form.  ``ratio`` must be above 1, so that forms lead to an end."""
    if ratio <= 1:
        raise ValueError("a form must be more frequent than its word")
    words = cut_lineage(counts.where((F.length("word") >= shortest) & (F.col("n") >= least)))
    has_form = -F.col("best.less") >= F.col("n") * ratio
    found = cut_lineage(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, F.col("best.word")).alias("form"),
        F.when(has_form, -F.col("best.less")).alias("form_n")))
    ends = roots(found.where("form IS NOT NULL"))
    return found.join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
