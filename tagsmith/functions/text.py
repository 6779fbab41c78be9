"""Title tokenisation shared by the index build, the recommender and the
word-count stream.

The rules are deliberately literal: split at every single space (so doubled,
leading and trailing spaces produce empty tokens), never at tabs, keep
punctuation attached, lower-case each token with the Unicode default full
mapping, and drop a short stop list.  All of it is built-in column
expressions, so it runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fifteen stop words dropped from titles after lower-casing.
STOP_WORDS = ("and", "an", "i", "not", "is", "are", "?", ".", "who", "in", "to", "how", "a",
              "the", "using")


def split_on_spaces(text: Column) -> Column:
    """Split at every single space, keeping every empty token ('' gives [''])."""
    return F.split(text, " ", -1)


def request_token_array(title: Column) -> Column:
    """Tokens of a request title as the recommender reads it.

    Trailing spaces are removed first; a title that is non-empty but only
    spaces has no token at all, while the empty title is one empty token.
    """
    trimmed = F.rtrim(title)
    return (F.when((title != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>"))
            .otherwise(split_on_spaces(trimmed)))


def keyword(token: Column) -> Column:
    """Lower-case one token (locale-free full Unicode mapping)."""
    return F.lower(token)


def is_kept_keyword(kw: Column) -> Column:
    """True when a lower-cased token is not a stop word."""
    return ~kw.isin(*STOP_WORDS)
