"""JSON message decoding and encoding as column expressions.

Request and response messages are JSON text.  Parsing goes through Spark's
VARIANT type (``try_parse_json``), which keeps each value's JSON type and
exact decimal digits, so the decoder can tell a number from a string, an
object from a scalar, and read epoch seconds without a detour through
floating point.  Everything stays in the JVM; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scalar message fields read as text; a JSON number or boolean is kept as its
# JSON text.
TEXT_FIELDS = ("sid", "title", "content")

MALFORMED = "malformed"
MISSING_TITLE = "missing_title"


def in_brackets(text: Column) -> Column:
    """The text parsed as the first item of a JSON array whose second is the text's
    hash.  The parser stops after the first whole value, so text that goes on after
    its document, even with a closing bracket, doesn't leave the hash in its place."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def only_item(items: Column, text: Column) -> Column:
    """The one document of a text parsed ``in_brackets``, else null."""
    whole = F.try_variant_get(items, "$[1]", "bigint") == F.xxhash64(text)
    return F.when(whole, F.try_variant_get(items, "$[0]", "variant"))


def document_text(text: Column, outer: Column) -> Column:
    """The text of the document itself, which may come as a JSON string (one
    level, never more)."""
    return F.when(F.schema_of_variant(outer) == F.lit("STRING"),
                  F.try_variant_get(outer, "$", "string")).otherwise(text)


def is_json_object(doc: Column) -> Column:
    """True for a parsed JSON object, false for anything else or null."""
    return F.coalesce(F.schema_of_variant(doc).startswith("OBJECT<"), F.lit(False))


def field(doc: Column, name: str) -> Column:
    """The raw variant value of a top-level field (null when absent)."""
    return F.try_variant_get(doc, f"$.{name}", "variant")


def field_kind(doc: Column, name: str) -> Column:
    """Type name of a top-level field: STRING, BIGINT, OBJECT<...>, VOID, ..."""
    return F.schema_of_variant(field(doc, name))


def field_text(doc: Column, name: str) -> Column:
    """A scalar field as text (numbers and booleans as their JSON text)."""
    return F.try_variant_get(doc, f"$.{name}", "string")


# Strings, numbers and punctuation of a JSON text.
JSON_TOKENS = r'"(?:[^"\\]++|\\.)*+"|-?[0-9][0-9.eE+-]*|[{}\[\]:,]'


def number_text(text: Column, name: str) -> Column:
    """The number of a top-level field as it stands in the document's text, so that
    it keeps its digits (``1.50``, ``1e3``); null if there is none."""
    def step(state: Column, token: Column) -> Column:
        top = state["depth"] == 1
        key = (F.when(top & token.startswith('"'), token).when(token == ":", state["key"]))
        found = top & (state["key"] == F.lit(f'"{name}"')) & F.regexp(token, F.lit("^[-0-9]"))
        depth = state["depth"] + F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        return F.struct(depth.alias("depth"), key.alias("key"),
                        F.when(found, token).otherwise(state["value"]).alias("value"))

    nothing = F.lit(None).cast("string")
    start = F.struct(F.lit(0).alias("depth"), nothing.alias("key"), nothing.alias("value"))
    return F.aggregate(F.regexp_extract_all(text, F.lit(JSON_TOKENS), 0), start, step, lambda state: state["value"])


def exact_text(doc: Column, text: Column, name: str) -> Column:
    """A top-level scalar field that is no string, as its JSON text."""
    return F.when(field_kind(doc, name) == "BOOLEAN", field_text(doc, name)).otherwise(
        F.coalesce(number_text(text, name), field_text(doc, name)))


def _is_scalar_or_absent(kind: Column) -> Column:
    return kind.isNull() | ~(kind.startswith("OBJECT<") | kind.startswith("ARRAY<"))


def _is_string_array_or_null(doc: Column) -> Column:
    kind = field_kind(doc, "tags")
    nulls = F.exists(F.try_variant_get(doc, "$.tags", "array<string>"), lambda t: t.isNull())
    return ~F.coalesce(nulls, F.lit(False)) & (
            kind.isNull() | (kind == F.lit("VOID")) | (kind == F.lit("ARRAY<STRING>"))
            | (kind == F.lit("ARRAY<VOID>")))


def exact_epoch_micros(seconds_text: Column) -> Column:
    """Epoch seconds given as decimal text (plain or scientific) to
    microseconds, exact, rounded half up; null when not numeric."""
    seconds = F.trim(seconds_text).try_cast("decimal(30,6)")
    return (seconds * F.lit(1000000)).try_cast("bigint")


def request_error(doc: Column) -> Column:
    """Why a parsed request document is rejected, or null when it is valid.

    'malformed' when it is no JSON object (after unwrapping a JSON string
    once) or a field has the wrong JSON type; 'missing_title' when title is
    absent or null.  ``doc`` is parsed in an earlier projection, so all
    lookups share one parse.
    """
    well_typed = is_json_object(doc)
    for name in TEXT_FIELDS + ("timestamp",):
        well_typed = well_typed & _is_scalar_or_absent(field_kind(doc, name))
    well_typed = well_typed & _is_string_array_or_null(doc)
    return (F.when(~well_typed, F.lit(MALFORMED))
            .when(field_text(doc, "title").isNull(), F.lit(MISSING_TITLE)))


def request_fields(doc: Column, error: Column, text: Column) -> list[Column]:
    """Message fields of a parsed request; null for rejected records.  ``text``
    is the document that ``doc`` was parsed from.

    ``obj_id`` and ``obj_sent_us`` are the replayed question id and send time
    of any record that is a JSON object, valid or not.
    """
    ok = error.isNull()
    is_object = is_json_object(doc)

    def keep(col: Column) -> Column:
        return F.when(ok, col)

    return [
        *(keep(F.when(field_kind(doc, name) == "STRING", field_text(doc, name))
               .when(field_kind(doc, name) != "VOID", exact_text(doc, text, name))).alias(name) for name in TEXT_FIELDS),
        keep(F.try_variant_get(doc, "$.tags", "array<string>")).alias("tags"),
        keep(F.when(field_kind(doc, "timestamp") != "VOID", field(doc, "timestamp"))).alias("timestamp"),
        keep(exact_epoch_micros(field_text(doc, "timestamp"))).alias("sent_us"),
        F.when(is_object, F.try_variant_get(doc, "$.id", "bigint")).alias("obj_id"),
        F.when(is_object, exact_epoch_micros(field_text(doc, "timestamp"))).alias("obj_sent_us"),
    ]


def encoded_response(sid: Column, title: Column, content: Column, timestamp: Column,
                     tags: Column) -> Column:
    """The response message: the request's fields with ``tags`` replaced,
    null fields left out, encoded once as a JSON object."""
    return F.to_json(F.struct(sid.alias("sid"), title.alias("title"),
                              content.alias("content"), tags.alias("tags"),
                              timestamp.alias("timestamp")))
