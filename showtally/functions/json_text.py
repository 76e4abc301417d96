"""Strict parsing of JSON from external sources."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    get_json_object,
    lit,
    rlike,
    schema_of_variant,
    sha1,
    when,
)

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column | str) -> Column:
    """Check whether the text is exactly one complete, valid JSON object. Never returns null.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, the text
    is wrapped in an array that ends with its own hash as a sentinel. The text cannot contain the
    sentinel, and the parser reaches it only after consuming the entire text.
    """
    sentinel = sha1(text)
    wrapped_json = concat(lit("["), text, lit(',"'), sentinel, lit('"]'))
    second_value = get(from_json(wrapped_json, "array<string>", STRICT_JSON), 1)
    is_valid = rlike(text, lit(r"^\s*\{")) & (second_value == sentinel)
    return coalesce(is_valid, lit(False))


def json_string(text: Column | str, object_path: str, field: str) -> Column:
    """Return the decoded `field` of the object at `object_path`, or null if it is not a string."""
    variant_value = from_json(get_json_object(text, object_path), f"`{field}` variant")[
        field
    ]
    value = get_json_object(text, f"{object_path}.{field}")
    return when(schema_of_variant(variant_value) == "STRING", value)
