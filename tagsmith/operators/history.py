"""Analytics over the question history export.

The export holds copies and earlier versions of questions.  Most reports
first reduce it to the current row of each id (greatest
last_activity_date) with one aggregate: ``max_by`` over a struct of the row,
which Spark merges map-side before the shuffle on id, so a question's
versions never need a window or a sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagsmith.functions.tags import split_tags, tag_set

QUESTION_COLUMNS = ("id", "title", "body", "tags", "creation_date", "last_activity_date",
                    "last_edit_date", "owner_user_id", "owner_display_name", "score", "view_count",
                    "answer_count", "comment_count")


def current_questions(questions: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """One row per id: the row with the greatest last_activity_date.

    Rows equal in (id, last_activity_date) are copies, so the pick is unique.
    ``columns`` limits what is carried (id and last_activity_date are always
    read); fewer columns means a narrower scan and a smaller shuffle.
    """
    cols = [c for c in (columns or QUESTION_COLUMNS) if c != "id"]
    latest = F.max_by(F.struct(*cols), F.col("last_activity_date"))
    return (questions.groupBy("id").agg(latest.alias("r"))
            .select("id", *[F.col(f"r.{c}").alias(c) for c in cols]))


def question_tag_sets(current: DataFrame) -> DataFrame:
    """id, creation_date, owner_user_id (when present) and tag: one row per
    distinct non-empty tag piece of each current question."""
    keep = [c for c in ("id", "creation_date", "owner_user_id") if c in current.columns]
    return current.select(*keep, F.explode(tag_set(F.col("tags"))).alias("tag"))


def tag_popularity(current: DataFrame) -> DataFrame:
    """Per tag: questions carrying it, first and last use, and its share of
    the questions that carry any tag."""
    tagged = question_tag_sets(current)
    n_tagged = tagged.agg(F.count_distinct("id").cast("double")).scalar()
    return (tagged.groupBy("tag")
            .agg(F.count(F.lit(1)).alias("questions"), F.min("creation_date").alias("first_used"),
                 F.max("creation_date").alias("last_used"))
            .select("tag", "questions", "first_used", "last_used",
                    (F.col("questions") / n_tagged).alias("share")))


def _tag_pairs(tags: Column) -> Column:
    """All unordered pairs (a < b) of a question's own tag set.

    Pairs are generated per row from that row's tags only, so the work is
    bounded by the tags of one question, never by a group of rows.
    """
    s = F.array_sort(tag_set(tags))
    idx = F.sequence(F.lit(0), F.size(s) - 1)
    return F.flatten(F.transform(idx, lambda i: F.transform(
        F.slice(s, i + 2, F.greatest(F.size(s) - i - 1, F.lit(0))),
        lambda b: F.struct(F.element_at(s, i + 1).alias("tag_a"), b.alias("tag_b")))))


def tag_cooccurrence(current: DataFrame) -> DataFrame:
    """Questions per unordered tag pair (tag_a < tag_b in code-point order)."""
    pairs = (current.where(F.size(tag_set(F.col("tags"))) >= 2)
             .select(F.explode(_tag_pairs(F.col("tags"))).alias("p")))
    return (pairs.groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b"))
            .agg(F.count(F.lit(1)).alias("questions")))


def tag_trends_by_month(current: DataFrame) -> DataFrame:
    """Questions per tag and calendar month of creation (session time zone,
    UTC in every job)."""
    month = F.trunc(F.to_date(F.col("creation_date")), "month")
    return (question_tag_sets(current).groupBy("tag", month.alias("month"))
            .agg(F.count(F.lit(1)).alias("questions")))


def normalize_tag(piece: Column) -> Column:
    """A tag with surrounding white space removed and lower-cased."""
    return F.lower(F.regexp_replace(piece, r"(?U)^\s+|\s+$", ""))


def tag_variants(questions: DataFrame) -> DataFrame:
    """Tag spellings that collapse to the same normalised tag.

    Two aggregates: (norm, piece) counts first, merged map-side, then one
    row per norm with its handful of spellings, so no norm ever gathers
    more than its distinct spellings.
    """
    pieces = (questions.select(F.explode(split_tags(F.col("tags"))).alias("piece"))
              .where(F.col("piece") != ""))
    per_piece = (pieces.groupBy(normalize_tag(F.col("piece")).alias("norm"), "piece")
                 .agg(F.count(F.lit(1)).alias("n")))
    return (per_piece.groupBy("norm")
            .agg(F.sort_array(F.collect_list("piece")).alias("variants"),
                 F.sum("n").cast("bigint").alias("occurrences"))
            .where(F.size("variants") >= 2))


QUALITY_CHECKS = ("rows", "exact_copies", "older_versions", "null_title", "blank_title",
                  "irregular_spacing", "non_ascii_title", "null_body", "null_tags",
                  "empty_tag_piece", "untrimmed_or_cased_tag")


def question_quality_checks(questions: DataFrame) -> DataFrame:
    """Row counts per data-quality defect of the history export.

    Per-row checks are conditional counts in one aggregate.  Copies and
    versions come from distinct (id, last_activity_date) pairs: rows equal
    in that pair are whole copies, so only two narrow columns are shuffled
    instead of entire rows with their bodies.
    """
    title, tags = F.col("title"), F.col("tags")

    def n(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1)))

    pieces = split_tags(tags)
    per_row = questions.agg(
        F.count(F.lit(1)).alias("rows"),
        n(title.isNull()).alias("null_title"),
        n(F.regexp(title, F.lit(r"(?U)^\s*$"))).alias("blank_title"),
        n(title.startswith(" ") | title.endswith(" ") | title.contains("  ")
          | title.contains("\t")).alias("irregular_spacing"),
        n(F.regexp(title, F.lit("[^\\x00-\\x7F]"))).alias("non_ascii_title"),
        n(F.col("body").isNull()).alias("null_body"),
        n(tags.isNull()).alias("null_tags"),
        n(F.array_contains(pieces, "")).alias("empty_tag_piece"),
        n(F.exists(pieces, lambda p: p != normalize_tag(p))).alias("untrimmed_or_cased_tag"),
    )
    versions = questions.select("id", "last_activity_date").distinct()
    n_versions = versions.agg(F.count(F.lit(1))).scalar()
    n_ids = versions.agg(F.count_distinct("id")).scalar()
    report = per_row.select(
        "rows", (F.col("rows") - n_versions).alias("exact_copies"),
        (n_versions - n_ids).alias("older_versions"), *QUALITY_CHECKS[3:])
    stack = ", ".join(f"'{c}', cast({c} as bigint)" for c in QUALITY_CHECKS)
    return report.selectExpr(f"stack({len(QUALITY_CHECKS)}, {stack}) as (check, rows)")


def author_tag_moves(current: DataFrame) -> DataFrame:
    """Which tags authors take up after which others.

    Two questions in a row of one author are a step, from each tag of the
    earlier one to each tag of the later one that the earlier one lacks.
    Untagged questions are passed over.  Neighbours are found within an author's
    days; only a day's first question looks back to the last of the day before
    it, so no task needs all questions of a busy author.
    """
    day = ["owner_user_id", "day"]
    asked = (current.where(F.col("owner_user_id").isNotNull() & (F.size(tag_set(F.col("tags"))) >= 1))
             .select("owner_user_id", F.to_date("creation_date").alias("day"), "creation_date", "id",
                     tag_set(F.col("tags")).alias("later")))
    last = asked.groupBy(*day).agg(F.max_by("later", F.struct("creation_date", "id")).alias("last"))
    day_before = last.select(*day, F.lag("last").over(Window.partitionBy("owner_user_id").orderBy("day")).alias("last"))
    in_day = Window.partitionBy(*day).orderBy("creation_date", "id")
    steps = (asked.withColumn("before", F.lag("later").over(in_day)).join(day_before, day)
             .select("owner_user_id", "later", F.coalesce("before", "last").alias("earlier")))
    moves = (steps.select("owner_user_id", "earlier", F.explode(F.array_except("later", "earlier")).alias("to_tag"))
             .select("owner_user_id", F.explode("earlier").alias("from_tag"), "to_tag"))
    return (moves.groupBy("from_tag", "to_tag", "owner_user_id").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("from_tag", "to_tag")
            .agg(F.sum("n").cast("bigint").alias("moves"), F.count(F.lit(1)).alias("authors")))


def owner_tag_profile(current: DataFrame, k: int = 3) -> DataFrame:
    """Per author: question count and the k tags on most of their questions.

    (owner, tag) counts are merged map-side, so an author owning a large
    share of the history sends at most one row per tag per map task; the
    ranking window then sees one row per distinct tag of an author.
    """
    owned = current.where(F.col("owner_user_id").isNotNull())
    per_tag = (question_tag_sets(owned).groupBy("owner_user_id", "tag")
               .agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("owner_user_id").orderBy(F.desc("n"), F.asc("tag"))
    top = (per_tag.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
           .select("owner_user_id", F.struct("rank", "tag").alias("t"),
                   F.lit(None).cast("bigint").alias("q")))
    counts = owned.groupBy("owner_user_id").agg(F.count(F.lit(1)).alias("q"))
    both = top.unionByName(counts.select("owner_user_id", F.lit(None).cast(top.schema["t"].dataType)
                                         .alias("t"), "q"))
    return (both.groupBy("owner_user_id")
            .agg(F.max("q").alias("questions"), F.sort_array(F.collect_list("t")).alias("ts"))
            .select("owner_user_id", "questions",
                    F.transform("ts", lambda x: x["tag"]).alias("top_tags")))
