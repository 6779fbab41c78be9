"""Final tags of requests while users' edits stream in.

An edit can arrive late, twice or before the answer that it changes, so no edit is
applied on arrival.  The state store keeps every request's edits, and each
micro-batch writes those of the requests it changed.  Readers apply the newest
version, in the order in which users made the edits, to the suggested tags.
The result is the same whatever the order of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagsmith.operators.edits import apply_edits
from tagsmith.streaming.monitors import start_batches
from tagsmith.streaming.sinks import CommittedBatchSink

EDITS = "array<struct<edited_at: timestamp, edit_id: bigint, removed: array<string>, added: array<string>>>"


class EditedTags:
    """Edits of each request below ``root``, kept by a stream of edits."""

    def __init__(self, root: str):
        self.edits = CommittedBatchSink(f"{root}/edits", f"request_id bigint, edits {EDITS}")

    def start(self, tag_edits: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        edit = F.struct("edited_at", "edit_id", "removed", "added")
        states = tag_edits.groupBy("request_id").agg(F.collect_set(edit).alias("edits"))
        return start_batches(states, self.edits.write, checkpoint, trigger, "update")

    def final_tags(self, spark: SparkSession, suggestions: DataFrame) -> DataFrame:
        """request_id, tags and number of edits of all edited requests in
        ``suggestions`` (request_id, tags)."""
        newest = self.edits.read(spark).groupBy("request_id").agg(F.max_by("edits", "batch_id").alias("edits"))
        return newest.join(suggestions.select("request_id", "tags"), "request_id").select(
            "request_id", apply_edits(F.col("tags"), F.sort_array("edits")).alias("tags"),
            F.size("edits").cast("bigint").alias("edits"))
