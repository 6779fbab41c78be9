"""Question history exported as CSV shards.

Exports have a header row, double-quoted fields that may span lines and
doubled quotes inside fields.  Columns are selected by header name, never by
position, because exports differ in column order.  Every column is read as
text, exactly as written: no trimming, no type inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HISTORY_TEXT_COLUMNS = ("id", "title", "body", "tags")

CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def read_questions_csv(spark: SparkSession, paths: str | list[str],
                       columns: tuple[str, ...] = HISTORY_TEXT_COLUMNS) -> DataFrame:
    """Read CSV shards (a glob, folder or list) and keep ``columns`` by name.

    Multi-line records cannot be split inside a file, so each file is read
    by one task; convert large exports to Parquet once and read that.
    """
    df = spark.read.options(**CSV_READ_OPTIONS).csv(paths)
    return df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in columns])
