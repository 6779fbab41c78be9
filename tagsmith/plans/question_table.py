"""The analysts' question table: every question with its best known tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsmith.functions.tags import tag_set
from tagsmith.operators import edits as ed
from tagsmith.operators import history as hist
from tagsmith.operators import recommend as rec
from tagsmith.plans.common import load
from tagsmith.plans.index_jobs import published_counts
from tagsmith.plans.recommend_jobs import accepted_requests
from tagsmith.session import cut_lineage, new_work_dir
from tagsmith.sources import snapshots
from tagsmith.sources.tables import QUESTIONS, TAG_EDITS


def publish_tagged_questions(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Publish history and live questions as one table: source, id, title,
    tags, origin and asked_at.

    Tags come from the author, else from users' edits of the suggestion, else
    from the suggestion; ``origin`` says which.  Live questions are accepted
    requests of a browser session; replays of the history have none.
    """
    own = F.array_sort(tag_set(F.col("tags")))
    history = hist.current_questions(load(spark, data_dir, QUESTIONS), ("title", "tags", "creation_date")).select(
        F.lit("history").alias("source"), "id", "title", F.when(F.size(own) > 0, own).alias("own"),
        F.col("creation_date").alias("asked_at"))
    live = accepted_requests(spark, data_dir).where(F.col("sid").isNotNull()).select(
        F.lit("live").alias("source"), F.col("request_id").alias("id"), "title",
        F.lit(None).cast("array<string>").alias("own"), F.col("broker_ts").alias("asked_at"))
    questions = cut_lineage(history.unionByName(live))

    untagged = questions.where(F.col("own").isNull() & F.col("title").isNotNull())
    suggested = cut_lineage(
        rec.recommend(untagged.select(F.struct("source", "id").alias("request_id"), "title"),
                      published_counts(spark, data_dir))
        .select("request_id.source", "request_id.id", F.col("tags").alias("suggested")))
    edited = ed.apply_tag_edits(
        suggested.where(F.col("source") == "live").select(F.col("id").alias("request_id"),
                                                          F.col("suggested").alias("tags")),
        load(spark, data_dir, TAG_EDITS))
    edited = edited.select(F.lit("live").alias("source"), F.col("request_id").alias("id"),
                           F.array_sort("tags").alias("edited"))
    tagged = (questions.join(suggested, ["source", "id"], "left").join(edited, ["source", "id"], "left")
              .select("source", "id", "title",
                      F.coalesce("own", "edited", "suggested", F.array().cast("array<string>")).alias("tags"),
                      F.when(F.col("own").isNotNull(), "author").when(F.col("edited").isNotNull(), "edited")
                      .otherwise("suggested").alias("origin"), "asked_at"))
    return spark.read.parquet(snapshots.publish(tagged, table_root or new_work_dir(spark, "tagged_questions"),
                                                sort_by="id"))
