"""Visits of browser sessions.

One session can send a large share of all requests, so neighbours are found
within a session's hours; only one row per hour is compared with the hours before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagsmith.session import cut_lineage


def session_visits(requests: DataFrame, edited: DataFrame, pause: str = "30 minutes") -> DataFrame:
    """Split each session's requests (request_id, sid, title, broker_ts) into visits: a
    request more than ``pause`` after the one before it starts a new one.

    One row per visit: sid, visit_start, visit_end, requests, titles (distinct ones) and
    edited, its requests that are in ``edited`` (request_id, any number of rows).
    """
    # Read four times below, so what was decoded is kept.
    asked = cut_lineage(requests.where(F.col("sid").isNotNull())
                        .join(edited.select("request_id").distinct().withColumn("edit", F.lit(1)), "request_id", "left")
                        .select("sid", "title", "broker_ts", "edit", F.date_trunc("hour", "broker_ts").alias("hour")))
    hour, in_order = ["sid", "hour"], Window.partitionBy("sid").orderBy("hour")
    in_hour = Window.partitionBy(*hour).orderBy("broker_ts")

    last = asked.groupBy(*hour).agg(F.max("broker_ts").alias("last"))
    before = last.select(*hour, F.lag("last").over(in_order).alias("before"))
    previous = F.coalesce(F.lag("broker_ts").over(in_hour), "before")
    begins = previous.isNull() | (F.col("broker_ts") > previous + F.expr(f"INTERVAL {pause}"))
    marked = asked.join(before, hour).withColumn("start", F.when(begins, F.col("broker_ts")))

    # The visit a request belongs to began in its own hour or in the latest one before with a start.
    starts = marked.groupBy(*hour).agg(F.max("start").alias("start"))
    open_visits = starts.select(*hour, F.max("start").over(
        in_order.rowsBetween(Window.unboundedPreceding, -1)).alias("open"))
    so_far = F.max("start").over(in_hour.rangeBetween(Window.unboundedPreceding, 0))
    visits = marked.withColumn("own", so_far).join(open_visits, hour).withColumn("visit_start", F.coalesce("own", "open"))
    per_title = (visits.groupBy("sid", "visit_start", "title")
                 .agg(F.max("broker_ts").alias("visit_end"), F.count("*").alias("requests"), F.count("edit").alias("edited")))
    return (per_title.groupBy("sid", "visit_start")
            .agg(F.max("visit_end").alias("visit_end"), F.sum("requests").alias("requests"),
                 F.count("title").alias("titles"), F.sum("edited").alias("edited")))
