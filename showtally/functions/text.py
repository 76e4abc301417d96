"""Helpers for trimming, splitting and joining manually entered text."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    concat_ws,
    create_map,
    lit,
    lower,
    nullif,
    split,
    transform,
    try_element_at,
)

# Characters stripped by `trim`: U+0009 to U+000D, all Unicode separators, and the byte order mark.
WHITESPACE = (
    "\t\n\v\f\r \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000\ufeff"
)


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def empty_to_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def default_if_empty(text: Column | str, default: str) -> Column:
    """Replace null or empty text with `default`. Whitespace-only text is not considered empty."""
    return coalesce(empty_to_null(text), lit(default))


def trim(text: Column | str) -> Column:
    """Strip `WHITESPACE` from both ends; Spark's built-in trim strips only spaces."""
    return btrim(text, lit(WHITESPACE))


def clean_text(text: Column | str) -> Column:
    """Trim the text, treating null as an empty string."""
    return trim(or_empty(text))


def fold(text: Column | str) -> Column:
    """Trim and lowercase the text for comparison, treating null as an empty string."""
    return lower(clean_text(text))


def blank_to_null(text: Column | str) -> Column:
    """Trim the text, returning null if the result is empty."""
    return empty_to_null(trim(text))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return clean_text(text) == ""


def split_list(text: Column | str, separators: str) -> Column:
    """Split on any separator character and return the trimmed, non-empty parts in order."""
    parts = split(text, f"[{re.escape(separators)}]")
    return array_remove(transform(parts, trim), "")


def join_non_empty(separator: str, *parts: Column | str) -> Column:
    """Join the parts with `separator`, skipping nulls and empty strings."""
    return concat_ws(separator, *map(empty_to_null, parts))


def look_up(key: Column | str, mapping: Mapping) -> Column:
    """Look up a key in a small constant mapping, returning null if it is missing."""
    entries = [lit(item) for pair in mapping.items() for item in pair]
    return try_element_at(create_map(*entries), key)


def decode(code: Column | str, labels: Mapping[str, str]) -> Column:
    """Map a code to its display label. Unknown codes pass through so validation can report them."""
    return coalesce(look_up(code, labels), code)
