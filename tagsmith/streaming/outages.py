"""Finding requests that nobody answered, while requests and replies stream in.

Both topics are read as one stream of events, grouped by request in the state
store, so a reply is matched whichever comes first and however late.  Every
micro-batch writes the requests it changed; the newest version of each counts.
After each batch the requests overdue by then are reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagsmith.operators import messages as msg
from tagsmith.streaming.monitors import start_batches
from tagsmith.streaming.sinks import CommittedBatchSink

REQUEST = "request_id bigint, sid string, title string, broker_ts timestamp"
DEADLINE = "10 minutes"


def request_states(requests: DataFrame, reply_log: DataFrame) -> DataFrame:
    """Per request_id of either stream: the accepted request, if it has come, and the
    times of its confirmed replies."""
    asked = msg.accepted(msg.decode_messages(requests)).select(
        "request_id", F.struct("sid", "title", "broker_ts").alias("request"), F.lit(None).cast("timestamp").alias("replied_at"))
    confirmed = reply_log.where("topic IS NOT NULL AND partition IS NOT NULL AND offset IS NOT NULL")
    replies = confirmed.select("request_id", F.lit(None).cast(asked.schema["request"].dataType).alias("request"), "replied_at")
    return (asked.unionByName(replies).groupBy("request_id")
            .agg(F.first("request", ignorenulls=True).alias("request"), F.collect_set("replied_at").alias("replies"))
            .select("request_id", "request.*", "replies"))


def answered_in_time(deadline: str = DEADLINE) -> Column:
    """Clocks differ, so a reply may also seem to come before its request."""
    sent, wait = F.col("broker_ts"), F.expr(f"INTERVAL {deadline}")
    return F.exists("replies", lambda t: (t >= sent - wait) & (t <= sent + wait))


class OutageMonitor:
    """Output of the monitor below ``root``: the states of requests, and after each
    batch a report of those overdue.  Reports look back over ``watched``."""

    def __init__(self, root: str, deadline: str = DEADLINE, watched: str = "1 day"):
        self.deadline, self.watched = deadline, watched
        self.states = CommittedBatchSink(f"{root}/states", f"{REQUEST}, replies array<timestamp>")
        self.reports = CommittedBatchSink(f"{root}/overdue", REQUEST)

    def start(self, requests: DataFrame, reply_log: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        def handle(changed: DataFrame, batch_id: int) -> None:
            self.states.write(changed, batch_id)
            self.reports.write(self.overdue(changed.sparkSession), batch_id)

        return start_batches(request_states(requests, reply_log), handle, checkpoint, trigger, "update")

    def unanswered(self, spark: SparkSession, since: Column | None = None) -> DataFrame:
        """Requests without a reply in time so far, every deadline counting as past."""
        states = self.states.read(spark).where("broker_ts IS NOT NULL")
        if since is not None:
            states = states.where(F.col("broker_ts") >= since)
        newest = F.max_by(F.struct("sid", "title", "broker_ts", "replies"), "batch_id")
        return (states.groupBy("request_id").agg(newest.alias("s")).select("request_id", "s.*")
                .where(~answered_in_time(self.deadline)).select("request_id", "sid", "title", "broker_ts"))

    def overdue(self, spark: SparkSession) -> DataFrame:
        """Those whose deadline had passed when the newest request came."""
        now = self.states.read(spark).agg(F.max("broker_ts")).first()[0]
        late = F.lit(now).cast("timestamp") - F.expr(f"INTERVAL {self.deadline}")
        return self.unanswered(spark, F.lit(now).cast("timestamp") - F.expr(f"INTERVAL {self.watched}")).where(
            F.col("broker_ts") < late)
