"""Stable keys and row hashes for feed records."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    sha1,
    struct,
    substring,
    to_json,
)

from showtally.functions.text import empty_to_null

# The program code in a poster file name, characters excluded from title slugs, and the slug prefix.
_POSTER_CODE_PATTERN = r"(?i)/(P[0-9]+)\.(?:jpg|png|webp)"
_NON_SLUG_PATTERN = r"[^a-z0-9가-힣]+"
_TITLE_SLUG_PREFIX = "t-"

_HASH_DIGITS = 16


def program_code(poster_url: Column | str) -> Column:
    """Extract the lowercased program code from a poster URL on any host, or null if absent."""
    return lower(empty_to_null(regexp_extract(poster_url, _POSTER_CODE_PATTERN, 1)))


def title_slug(title: Column | str) -> Column:
    """Build the fallback key for a record with no program code: 'A b (2)!' gives 't-a-b-2'."""
    slug = regexp_replace(lower(title), _NON_SLUG_PATTERN, "-")
    return concat(lit(_TITLE_SLUG_PREFIX), btrim(slug, lit("-")))


def row_hash(*fields: Column | str) -> Column:
    """Serialize the fields as a compact JSON object and return its SHA-1's first 16 hex digits.

    These hashes are persisted in sync state, so changing the format requires a new schema version.
    """
    row_json = to_json(struct(*fields), {"ignoreNullFields": "false"})
    return substring(sha1(row_json), 1, _HASH_DIGITS)
