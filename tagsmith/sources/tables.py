"""Reading the recommender's input tables.

Each table is stored as Parquet under one folder, ``<data_dir>/<name>.parquet``.
Readers select columns by name right away so the scan reads only what a job
needs (Parquet column pruning) and filters land in the scan as pushed
predicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

QUESTIONS = "questions"
REQUESTS = "requests"
RESPONSES = "responses"
REPLY_LOG = "reply_log"
SEND_LOG = "send_log"
TAG_EDITS = "tag_edits"
STORE_DUMP = "store_dump"
PLAIN_LINES = "plain_lines"

# Column layout of each input table, used for streaming reads, which need a
# fixed schema up front.
SCHEMAS = {
    QUESTIONS: ("id bigint, title string, body string, tags string, creation_date timestamp, "
                "last_activity_date timestamp, last_edit_date timestamp, owner_user_id bigint, "
                "owner_display_name string, score bigint, view_count bigint, answer_count bigint, "
                "comment_count bigint"),
    REQUESTS: ("request_id bigint, topic string, partition int, offset bigint, "
               "broker_ts timestamp, key string, value string"),
    RESPONSES: ("delivery_id bigint, consumer int, topic string, partition int, offset bigint, "
                "received_at timestamp, value string"),
    REPLY_LOG: ("reply_id bigint, request_id bigint, topic string, partition int, offset bigint, "
                "replied_at timestamp"),
    SEND_LOG: "send_id bigint, producer int, question_id bigint, sent_at timestamp, payload_bytes int",
    TAG_EDITS: ("edit_id bigint, request_id bigint, sid string, removed array<string>, "
                "added array<string>, edited_at timestamp"),
    STORE_DUMP: "key string, field string, value string",
    PLAIN_LINES: "line_id bigint, produced_at timestamp, value string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one input table."""
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that has fewer partitions than the cluster has task
    slots, so per-row work before the first shuffle (JSON parsing,
    tokenising) runs on every core.

    Large inputs already split into many more partitions than slots and
    pass through untouched; only a few small files or one large row group
    pay the extra exchange.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one input table with its fixed schema.

    New Parquet files dropped next to the table are picked up as they arrive;
    ``max_files_per_trigger`` caps the size of one micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(stream_source_path(spark, table_path(data_dir, name)))


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as it is, a single
    file as a glob that matches it (the source lists folders, not files)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return path + "*"
    return path
