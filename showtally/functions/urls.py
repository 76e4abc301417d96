"""Helpers for validating and building URLs."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    replace,
    substring_index,
    url_encode,
    when,
)

from showtally.functions.text import trim


def allowed_url(url: Column | str, hosts: Iterable[str]) -> Column:
    """Return the trimmed HTTP(S) URL if its exact host is in `hosts` (ignoring case), else null."""
    trimmed_url = trim(url)
    host_pattern = "|".join(map(re.escape, hosts))
    return when(trimmed_url.rlike(f"(?i)^https?://(?:{host_pattern})/"), trimmed_url)


def form_encode(text: Column | str) -> Column:
    """Encode a query value: '+' for a space, %XX for all but letters, digits and `_.-~`."""
    # Java's encoder follows an older standard, which keeps '*' and escapes '~'.
    encoded = replace(url_encode(text), lit("*"), lit("%2A"))
    return replace(encoded, lit("%7E"), lit("~"))


def query_url(base_url: str, parameters: Mapping[str, Column]) -> Column:
    """Append form-encoded query parameters to `base_url`, preserving their order."""
    pairs = [
        concat(lit(f"{name}="), form_encode(value))
        for name, value in parameters.items()
    ]
    return concat(lit(f"{base_url}?"), concat_ws("&", *pairs))


def url_basename(url: Column | str) -> Column:
    """Return the part of a URL after its last slash."""
    return substring_index(url, "/", -1)
