"""Tag-string helpers.

Question tags arrive as one string joined by '|'.  The index build takes the
pieces as they are (empty pieces and repeats included); analytics over
questions use the set of distinct non-empty pieces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tags(tags: Column) -> Column:
    """Pieces of a '|'-joined tag string, as-is; null stays null."""
    return F.split(tags, "[|]", -1)


def tag_set(tags: Column) -> Column:
    """Distinct non-empty pieces of a tag string (case and spaces kept)."""
    return F.array_distinct(F.filter(split_tags(tags), lambda t: t != F.lit("")))
