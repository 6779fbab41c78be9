"""Key-value export and import of the keyword index.

An external key-value store holds one entry per keyword under the key
``questionTag:<keyword>``.  Export writes the tag counts as a JSON array of
{tag, cnt}; import reads that format and the older list text
``WrappedArray([tag,count], [tag,count], ...)`` back into flat counts, and
quarantines entries it cannot read instead of failing the job.  Both sides
are column expressions over whole tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagsmith.functions.messages import in_brackets, only_item

KEY_PREFIX = "questionTag:"
LIST_OPEN = "WrappedArray("
ENTRY_SCHEMA = "array<struct<tag:string,cnt:bigint>>"


def export_entries(index: DataFrame, prefix: str = KEY_PREFIX) -> DataFrame:
    """Nested index to (key, value) entries; value is a JSON array of
    {tag, cnt} in tag order."""
    return index.select(F.concat(F.lit(prefix), F.col("keyword")).alias("key"),
                        F.to_json(F.col("tag_counts")).alias("value"))


def _parse_list_text(value: Column) -> tuple[Column, Column]:
    """Parse 'WrappedArray([t,n], ...)' -> (array<struct<tag,cnt>>, ok).

    A count is the digits after the last comma of an element, so a tag may
    itself hold commas.
    """
    inner = F.substring(value, len(LIST_OPEN) + 1, F.length(value) - len(LIST_OPEN) - 1)
    framed = value.startswith(LIST_OPEN) & value.endswith(")")
    body = F.when(inner.startswith("[") & inner.endswith("]"),
                  F.substring(inner, 2, F.length(inner) - 2))
    elements = F.split(body, F.lit(r"\], \["), -1)
    pairs = F.transform(elements, lambda e: F.struct(
        F.regexp_extract(e, r"(?s)^(.*),([^,]*)\z", 1).alias("tag"),
        F.regexp_extract(e, r"(?s)^(.*),([^,]*)\z", 2).alias("digits"),
        F.regexp(e, F.lit(r"(?s)^.*,[0-9]+\z")).alias("well_formed")))
    parsed = F.transform(pairs, lambda p: F.struct(
        p["tag"].alias("tag"), p["digits"].try_cast("bigint").alias("cnt")))
    elements_ok = F.forall(pairs, lambda p: p["well_formed"]) & F.forall(
        parsed, lambda p: p["cnt"].isNotNull())
    empty = inner == ""
    ok = framed & (empty | (body.isNotNull() & elements_ok))
    return F.when(empty, F.array().cast(ENTRY_SCHEMA)).otherwise(parsed), ok


def _parse_json_list(value: Column) -> tuple[Column, Column]:
    """Parse a JSON array of {tag, cnt} -> (array<struct<tag,cnt>>, ok).

    Every element must have a string tag and an integral cnt within the
    64-bit range that is not negative; otherwise the whole entry fails.
    """
    doc = only_item(in_brackets(value), value)
    kind = F.schema_of_variant(doc)
    parsed = F.try_variant_get(doc, "$", ENTRY_SCHEMA)
    typed = kind.isin("ARRAY<VOID>", "ARRAY<OBJECT<cnt: BIGINT, tag: STRING>>")
    ok = (typed & parsed.isNotNull()
          & F.forall(parsed, lambda p: p["cnt"].isNotNull() & (p["cnt"] >= 0) & p["tag"].isNotNull()))
    return parsed, F.coalesce(ok, F.lit(False))


def parse_entries(dump: DataFrame, prefix: str = KEY_PREFIX) -> DataFrame:
    """Every entry under ``prefix`` with keyword, parsed pairs and a reason
    (null when the entry is accepted)."""
    rows = dump.where(F.col("key").startswith(prefix)).select(
        "key", "value", F.substring(F.col("key"), len(prefix) + 1, 1 << 30).alias("keyword"))
    value = F.col("value")
    text_pairs, text_ok = _parse_list_text(value)
    json_pairs, json_ok = _parse_json_list(value)
    is_text = value.startswith(LIST_OPEN)
    pairs = F.when(is_text, text_pairs).otherwise(json_pairs)
    ok = F.coalesce(F.when(is_text, text_ok).otherwise(json_ok), F.lit(False))
    reason = (F.when(value.isNull(), F.lit("null_value"))
              .when(~ok, F.when(is_text, F.lit("bad_list_text")).otherwise(F.lit("bad_json_list"))))
    return rows.select("key", "keyword", "value", F.when(ok, pairs).alias("pairs"),
                       reason.alias("reason"))


def import_entries(parsed: DataFrame) -> DataFrame:
    """Accepted entries to flat (keyword, tag, cnt) counts; a tag repeated
    within a keyword is summed."""
    flat = (parsed.where(F.col("reason").isNull())
            .select("keyword", F.explode("pairs").alias("p"))
            .select("keyword", F.col("p.tag").alias("tag"), F.col("p.cnt").alias("cnt")))
    return (flat.groupBy("keyword", "tag")
            .agg(F.sum(F.col("cnt").cast("decimal(38,0)")).try_cast("bigint").alias("cnt")))


def quarantined_entries(parsed: DataFrame) -> DataFrame:
    """Rejected entries with their key and the reason."""
    return parsed.where(F.col("reason").isNotNull()).select("key", "value", "reason")
