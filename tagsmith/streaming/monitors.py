"""Stream monitors and running counts over the topics.

Two patterns, picked per job:

* **Stateful aggregation** (``stream_word_count``, ``stream_index_build``):
  a streaming ``groupBy().count()`` in update mode keeps the running totals
  in the checkpointed state store; every micro-batch emits the rows it
  changed.  Partial aggregation runs before the state shuffle, so a hot word
  costs one row per task.
* **Per-batch partial aggregates** (the windowed monitors): counts that
  need distinct values (sessions, requests per keyword) cannot be kept by a
  streaming aggregate, so each micro-batch writes its own partial result
  (sums, maxima, distinct keys or HLL sketches) to a committed sink, and
  the final view merges the partials with one batch aggregate.  Nothing is
  dropped for lateness: a late record simply adds to its window's partial
  in the batch that carries it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagsmith.functions.text import keyword, split_on_spaces
from tagsmith.operators import index as ix
from tagsmith.operators import messages as msg
from tagsmith.operators import recommend as rec
from tagsmith.sources import snapshots
from tagsmith.sources.tables import spread
from tagsmith.streaming.sinks import CommittedBatchSink


def start_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                  trigger: dict | None = None, output_mode: str = "append") -> StreamingQuery:
    """Run ``handle(batch, batch_id)`` for every micro-batch of ``stream``."""
    return (stream.writeStream.foreachBatch(handle).outputMode(output_mode)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def window_start(ts: Column, length: str) -> Column:
    """Start of the tumbling window holding ``ts`` (epoch aligned, so whole
    UTC minutes and hours)."""
    return F.window(ts, length).start


# --- running word count (stateful) -------------------------------------

WORD_COUNT_SCHEMA = "word string, cnt bigint"


def word_counts(lines: DataFrame) -> DataFrame:
    """Running count of every lower-cased space-separated token of ``value``."""
    tokens = (lines.where(F.col("value").isNotNull())
              .select(F.explode(split_on_spaces(F.col("value"))).alias("token")))
    words = tokens.select(keyword(F.col("token")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def start_word_count(lines: DataFrame, sink: CommittedBatchSink, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Emit the updated word counts of every micro-batch to ``sink``."""
    return start_batches(word_counts(lines), sink.write, checkpoint, trigger, "update")


def latest_counts(updates: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The newest emitted value per key across committed update batches."""
    return (updates.groupBy(*keys).agg(F.max_by(value, "batch_id").alias(value)))


# --- index counts kept current (stateful, published per batch) ----------

def start_index_build(questions: DataFrame, snapshot_root: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Keep keyword-tag counts current as history rows arrive and publish
    the complete counts as a new snapshot version after every micro-batch.

    The publish step replaces the changed (keyword, tag) rows of the previous
    snapshot with their new totals, so re-running a batch rewrites the same
    values and never double counts.
    """
    counts = ix.keyword_tag_counts(questions.select("title", "tags"))

    def publish(updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        previous = snapshots.latest_path(spark, snapshot_root)
        merged = updates.select("keyword", "tag", "cnt")
        if previous is not None:
            kept = spark.read.parquet(previous).join(merged, ["keyword", "tag"], "left_anti")
            merged = kept.unionByName(merged)
        snapshots.publish(merged, snapshot_root, sort_by="keyword")

    return start_batches(counts, publish, checkpoint, trigger, "update")


# --- windowed monitors (per-batch partials) ------------------------------

LATENCY_PARTIAL_SCHEMA = "window_start timestamp, n bigint, sum_us bigint, max_us bigint"


def latency_partials(responses: DataFrame) -> DataFrame:
    lat = msg.message_latency(responses).withColumn("received_at",
                                                    F.timestamp_micros("received_us"))
    return (lat.groupBy(window_start(F.col("received_at"), "1 minute").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("latency_us").cast("bigint").alias("sum_us"),
                 F.max("latency_us").alias("max_us")))


def latency_per_minute(partials: DataFrame) -> DataFrame:
    return (partials.groupBy("window_start")
            .agg(F.sum("n").cast("bigint").alias("n"), F.sum("sum_us").alias("s"),
                 F.max("max_us").alias("max_latency_us"))
            .select("window_start", "n", (F.col("s") / F.col("n")).alias("mean_latency_us"),
                    "max_latency_us"))


REQUEST_PARTIAL_SCHEMA = ("window_start timestamp, sid string, total bigint, accepted bigint, "
                          "rejected bigint")


def request_partials(requests: DataFrame) -> DataFrame:
    """Per (minute, accepted sid) of one batch: records, accepted, rejected.

    Rejected records carry no sid, so they fall in the null-sid row."""
    d = msg.decode_messages(requests)
    ok = F.col("error").isNull()
    return (d.groupBy(window_start(F.col("broker_ts"), "1 minute").alias("window_start"),
                      F.when(ok, F.col("sid")).alias("sid"))
            .agg(F.count(F.lit(1)).alias("total"), F.count(F.when(ok, 1)).alias("accepted"),
                 F.count(F.when(~ok, 1)).alias("rejected")))


def requests_per_minute(partials: DataFrame) -> DataFrame:
    return (partials.groupBy("window_start")
            .agg(F.sum("total").cast("bigint").alias("total"),
                 F.sum("accepted").cast("bigint").alias("accepted"),
                 F.sum("rejected").cast("bigint").alias("rejected"),
                 F.count_distinct("sid").alias("sessions")))


SESSION_PARTIAL_SCHEMA = "window_start timestamp, sketch binary, records bigint"


def session_partials(requests: DataFrame) -> DataFrame:
    """Per hour of one batch: an HLL sketch of accepted sids and the count
    of those records."""
    d = msg.accepted(msg.decode_messages(requests)).where(F.col("sid").isNotNull())
    return (d.groupBy(window_start(F.col("broker_ts"), "1 hour").alias("window_start"))
            .agg(F.hll_sketch_agg("sid", 14).alias("sketch"),
                 F.count(F.lit(1)).alias("records")))


def sessions_per_hour(partials: DataFrame) -> DataFrame:
    """Merge the hourly sketches of all batches into distinct-session
    estimates (relative standard error about 0.8% at lgK 14)."""
    return (partials.groupBy("window_start")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("sessions"),
                 F.sum("records").cast("bigint").alias("records")))


KEYWORD_PARTIAL_SCHEMA = "window_start timestamp, keyword string, occurrences bigint, requests bigint"


def keyword_partials(requests: DataFrame) -> DataFrame:
    """Per (hour, keyword) of one batch: occurrences and distinct requests.

    A request record lives in exactly one batch, so distinct requests per
    batch add up to distinct requests overall."""
    acc = msg.accepted(msg.decode_messages(requests)).select("request_id", "broker_ts", "title")
    tokens = rec.tokenize_requests(acc, keep=("broker_ts",))
    return (tokens.groupBy(window_start(F.col("broker_ts"), "1 hour").alias("window_start"),
                           "keyword")
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 F.count_distinct("request_id").alias("requests")))


def trending_keywords(partials: DataFrame) -> DataFrame:
    return (partials.groupBy("window_start", "keyword")
            .agg(F.sum("occurrences").cast("bigint").alias("occurrences"),
                 F.sum("requests").cast("bigint").alias("requests")))


ANSWER_PARTIAL_SCHEMA = ("topic string, partition int, offset bigint, received_at timestamp, "
                         "delivery_id bigint, sid string, title string, tags array<string>")


def answer_partials(responses: DataFrame) -> DataFrame:
    """The first delivery of each response record in one batch: what it
    answered to which session (a null sid: to none)."""
    first = F.min_by("value", F.struct("received_at", "delivery_id"))
    records = (responses.groupBy("topic", "partition", "offset")
               .agg(first.alias("value"), F.min(F.struct("received_at", "delivery_id")).alias("f"))
               .select("topic", "partition", "offset", "f.*", "value"))
    return msg.session_answers(records)


def current_session_tags(partials: DataFrame) -> DataFrame:
    """The newest answer of each session.  A record delivered in several batches
    counts by its first delivery."""
    answer = F.struct("received_at", "delivery_id", "sid", "title", "tags")
    first = (partials.groupBy("topic", "partition", "offset")
             .agg(F.min_by(answer, F.struct("received_at", "delivery_id")).alias("a")).select("a.*"))
    return (first.where(F.col("sid").isNotNull()).groupBy("sid")
            .agg(F.max_by(F.struct("title", "tags", "received_at"), F.struct("received_at", "delivery_id")).alias("a"))
            .select("sid", "a.*"))


def start_partials(stream: DataFrame, partial: Callable[[DataFrame], DataFrame],
                   sink: CommittedBatchSink, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Write ``partial(batch)`` of every micro-batch to ``sink``."""
    return start_batches(stream, lambda df, batch_id: sink.write(partial(spread(df)), batch_id),
                         checkpoint, trigger)


def read_merged(spark: SparkSession, sink: CommittedBatchSink,
                merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    return merge(sink.read(spark))
