"""Message-level operators over the request and response topics.

Requests and responses are captured topic records (topic, partition,
offset, time, key, value).  These operators validate and parse the JSON
values, encode responses, replay history questions as requests, route
responses by session and collapse redeliveries.  All are narrow
projections or single-shuffle aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagsmith.functions.messages import (
    document_text,
    in_brackets,
    only_item,
    request_error,
    request_fields,
    encoded_response,
    exact_epoch_micros,
    field_text,
    is_json_object,
)

DECODED_COLUMNS = ("request_id", "sid", "title", "content", "tags", "sent_us", "error")


ENVELOPE = ("request_id", "broker_ts", "key")


def decode_messages(requests: DataFrame, keep: tuple[str, ...] = ENVELOPE) -> DataFrame:
    """Every request record with its decoded message fields.

    Besides the decoded columns this keeps what later steps need: the columns
    ``keep`` of the envelope, the raw value, the raw timestamp (a VARIANT, so
    responses can echo it unchanged), and msg_id and msg_sent_us, the
    replayed question id and send time of any record that is a JSON object.
    """
    envelope = [c for c in (*keep, "value") if c in requests.columns]
    inner = F.when(F.schema_of_variant("outer") == F.lit("STRING"), in_brackets(F.col("text")))
    parsed = (requests.select(*envelope, in_brackets(F.col("value")).alias("items"))
              .select(*envelope, only_item(F.col("items"), F.col("value")).alias("outer"))
              .select(*envelope, "outer", document_text(F.col("value"), F.col("outer")).alias("text"))
              .select(*envelope, "outer", "text", inner.alias("inner"))
              .select(*envelope, "text", F.when(F.schema_of_variant("outer") == F.lit("STRING"), only_item(F.col("inner"), F.col("text")))
                      .otherwise(F.col("outer")).alias("doc")))
    checked = parsed.select(*envelope, "doc", "text", request_error(F.col("doc")).alias("error"))
    return (checked.select(*envelope, *request_fields(F.col("doc"), F.col("error"), F.col("text")), "error")
            .withColumnRenamed("obj_id", "msg_id").withColumnRenamed("obj_sent_us", "msg_sent_us"))


def decode_requests(requests: DataFrame) -> DataFrame:
    """One row per request record: parsed message fields, or null fields and
    a reason in ``error`` ('malformed' or 'missing_title')."""
    return decode_messages(requests).select(*DECODED_COLUMNS)


def accepted(decoded: DataFrame) -> DataFrame:
    """Records that decoded into a valid message."""
    return decoded.where(F.col("error").isNull())


def rejected(decoded: DataFrame) -> DataFrame:
    """Quarantine rows: request_id, the raw value and the reason."""
    return decoded.where(F.col("error").isNotNull()).select("request_id", "value", "error")


def write_decoded(decoded: DataFrame, path: str) -> None:
    """Write decoded records split by outcome; rejected rows keep their raw
    value and reason (the quarantine), accepted rows their message fields."""
    outcome = F.when(F.col("error").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    (decoded.select(*DECODED_COLUMNS, F.when(F.col("error").isNotNull(), F.col("value")).alias("value"),
                    outcome.alias("outcome"))
     .write.mode("errorifexists").partitionBy("outcome").parquet(path))


def encode_responses(decoded_with_tags: DataFrame) -> DataFrame:
    """Response text per accepted request: its sid, title, content and
    timestamp as received, and its recommended tags replacing any incoming
    ones.  Expects columns request_id, sid, title, content, timestamp, tags."""
    return decoded_with_tags.select(
        "request_id",
        encoded_response(F.col("sid"), F.col("title"), F.col("content"), F.col("timestamp"),
                         F.col("tags")).alias("value"))


def replay_questions(questions: DataFrame, send_clock: Column | None = None) -> DataFrame:
    """Replay history rows as request messages stamped with a send time.

    The message is one JSON object, encoded once: id, title, content (the
    body) and timestamp, epoch seconds with six decimals.  ``send_clock`` is
    the stamping time as a timestamp column (by default the clock is read for
    every message); sent_us is the same instant in microseconds, so
    timestamp x 10^6 == sent_us holds exactly.
    """
    millis = F.reflect(F.lit("java.lang.System"), F.lit("currentTimeMillis")).cast("bigint")
    questions = questions.select("id", "title", "body", (
        F.unix_micros(send_clock) if send_clock is not None else millis * 1000).alias("sent_us"))
    sent_us = F.col("sent_us")
    seconds = (sent_us.cast("decimal(20,0)") / F.lit(1000000)).cast("decimal(20,6)")
    msg = F.to_json(F.struct(F.col("id").alias("id"), F.col("title").alias("title"),
                             F.col("body").alias("content"),
                             seconds.alias("timestamp")))
    return questions.select("id", msg.alias("value"), "sent_us")


def parsed_responses(responses: DataFrame) -> DataFrame:
    """Responses whose value is a JSON object, with the parsed document."""
    return (responses.withColumn("items", in_brackets(F.col("value")))
            .withColumn("doc", only_item(F.col("items"), F.col("value"))).drop("items").where(is_json_object(F.col("doc"))))


def route_by_session(responses: DataFrame) -> DataFrame:
    """Every response that parses as an object, addressed by its sid.

    sid is null when absent; tags is the response's tag array (empty when
    absent).  Redeliveries are kept.
    """
    p = parsed_responses(responses)
    tags = F.coalesce(F.try_variant_get(F.col("doc"), "$.tags", "array<string>"),
                      F.array().cast("array<string>"))
    return p.select("delivery_id", field_text(F.col("doc"), "sid").alias("sid"), tags.alias("tags"))


def session_answers(responses: DataFrame) -> DataFrame:
    """Each response with the sid, title and tags of its value in place of the
    value; no tags give an empty array, a value that is no JSON object no sid."""
    doc, others = F.col("doc"), [c for c in responses.columns if c != "value"]
    parsed = responses.select(*others, "value", in_brackets(F.col("value")).alias("items")).select(
        *others, only_item(F.col("items"), F.col("value")).alias("doc"))
    sid = F.when(is_json_object(doc), field_text(doc, "sid"))
    tags = F.coalesce(F.try_variant_get(doc, "$.tags", "array<string>"), F.array().cast("array<string>"))
    return parsed.select(*others, sid.alias("sid"), field_text(doc, "title").alias("title"), tags.alias("tags"))


def dedupe_responses(responses: DataFrame) -> DataFrame:
    """One row per response record (topic, partition, offset): its earliest
    delivery (ties: smallest delivery_id) and how many deliveries it had.

    A single aggregate: min over a (received_at, delivery_id) struct picks
    the first delivery without a window or a second pass.
    """
    first = F.min(F.struct("received_at", "delivery_id"))
    return (responses.groupBy("topic", "partition", "offset")
            .agg(first.alias("f"), F.count(F.lit(1)).alias("deliveries"))
            .select("topic", "partition", "offset", F.col("f.delivery_id").alias("delivery_id"),
                    F.col("f.received_at").alias("received_at"), "deliveries"))


def repeated_request_payloads(requests: DataFrame) -> DataFrame:
    """Request values seen in two or more records, with the first record.

    Grouping is on the value itself (byte-wise string equality); a partial
    aggregate keeps one row per value per map task before the shuffle.
    """
    first = F.min(F.struct("broker_ts", "request_id"))
    return (requests.where(F.col("value").isNotNull()).groupBy("value")
            .agg(F.count(F.lit(1)).alias("records"), first.alias("f"),
                 F.max("broker_ts").alias("last_broker_ts"))
            .where(F.col("records") >= 2)
            .select("value", "records", F.col("f.request_id").alias("first_request_id"),
                    F.col("f.broker_ts").alias("first_broker_ts"), "last_broker_ts"))


def response_send_micros(responses: DataFrame) -> DataFrame:
    """Responses whose value is a JSON object with a numeric timestamp (a JSON
    number or decimal text), with sent_us and received_us."""
    p = parsed_responses(responses)
    ts_text = F.try_variant_get(F.col("doc"), "$.timestamp", "string")
    kind = F.schema_of_variant(F.try_variant_get(F.col("doc"), "$.timestamp", "variant"))
    numeric_kind = ~(kind.startswith("OBJECT<") | kind.startswith("ARRAY<") | (kind == "BOOLEAN")
                     | (kind == "VOID"))
    sent_us = F.when(numeric_kind, exact_epoch_micros(ts_text))
    return (p.select("delivery_id", "consumer", sent_us.alias("sent_us"),
                     F.unix_micros(F.col("received_at")).alias("received_us"))
            .where(F.col("sent_us").isNotNull()))


def message_latency(responses: DataFrame) -> DataFrame:
    """Per received response: send time, receive time and their difference
    in microseconds (negative values from clock skew are kept)."""
    return response_send_micros(responses).select(
        "delivery_id", "consumer", "sent_us", "received_us",
        (F.col("received_us") - F.col("sent_us")).alias("latency_us"))


SESSION_BUCKETS = 64
UNADDRESSED = "unaddressed"


def session_route(sid: Column, buckets: int = SESSION_BUCKETS) -> Column:
    """Destination of a response: a bucket fixed by the hash of its sid, or
    the separate 'unaddressed' destination when there is no sid.

    xxhash64 of a null is not null, so a null sid is routed apart explicitly.
    """
    return (F.when(sid.isNull(), F.lit(UNADDRESSED))
            .otherwise(F.format_string("s%03d", F.pmod(F.xxhash64(sid), F.lit(buckets)))))


def write_routed(routed: DataFrame, path: str, buckets: int = SESSION_BUCKETS) -> None:
    """Write responses into one folder per destination (``route=...``).

    Each task sorts its rows by destination and streams them out, so a
    session holding a large share of the traffic is still written by many
    tasks instead of being funnelled into one.
    """
    (routed.withColumn("route", session_route(F.col("sid"), buckets))
     .sortWithinPartitions("route")
     .write.mode("errorifexists").partitionBy("route").parquet(path))


def read_routed(spark, path: str, sid: str | None = None,
                buckets: int = SESSION_BUCKETS) -> DataFrame:
    """Read routed responses back; with ``sid``, only that session's
    destination folder is scanned (partition pruning).  ``buckets`` must be
    the count the responses were written with."""
    df = spark.read.schema("delivery_id bigint, sid string, tags array<string>, route string").parquet(path)
    if sid is not None:
        route = spark.range(1).select(session_route(F.lit(sid), buckets).alias("r")).first()["r"]
        df = df.where((F.col("route") == route) & (F.col("sid") == sid))
    return df.select("delivery_id", "sid", "tags")
