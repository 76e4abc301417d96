"""Person search client: request URLs, response parsing, and recorded and live resolvers."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, equal_null, lit, when

from showtally.functions.json_text import is_json_object, json_string
from showtally.functions.text import empty_to_null
from showtally.functions.urls import query_url
from showtally.operators.lookup import CallLimits, Lookup, run_rate_limited_lookups

# Search endpoint, search language and base URL for 185-pixel portraits.
SEARCH_URL = "https://people.example/search/person"
SEARCH_LANGUAGE = "ko-KR"
IMAGE_BASE_URL = "https://faces.example/w185"

Resolver = Callable[[DataFrame], DataFrame]
"""Maps a DataFrame of distinct names to one (`person_name`, `image_url`, `failed`) row per name."""


def request_url(name: Column, search_url: str = SEARCH_URL) -> Column:
    """Build the search URL for a name. Credentials are omitted; the lookup call adds them."""
    return query_url(
        search_url, {"query": name, "language": lit(SEARCH_LANGUAGE), "page": lit("1")}
    )


def parse_responses(
    responses: DataFrame, image_base_url: str = IMAGE_BASE_URL
) -> DataFrame:
    """Parse `http_status` and `response` into `image_url` and `failed` for each `person_name`.

    Only the first result is used, since later ones are other people. A person without a portrait
    gets a null `image_url` but is not marked as `failed`.
    """
    succeeded = equal_null("http_status", lit(200)) & is_json_object("response")
    profile_path = empty_to_null(
        json_string("response", "$.results[0]", "profile_path")
    )
    image_url = when(~col("failed"), concat(lit(image_base_url), profile_path))
    return responses.withColumn("failed", ~succeeded).select(
        "person_name", image_url.alias("image_url"), "failed"
    )


def make_recorded_resolver(responses: DataFrame) -> Resolver:
    """Create a resolver backed by recorded responses. Names without one are marked as failed."""
    return lambda names: parse_responses(
        names.select("person_name").join(responses, "person_name", "left")
    )


def make_live_resolver(lookup: Lookup, limits: CallLimits = CallLimits()) -> Resolver:
    """Create a resolver that adds `request_url` to each name's row and passes it to `lookup`."""

    def resolve(names: DataFrame) -> DataFrame:
        requests = names.withColumn("request_url", request_url(col("person_name")))
        return parse_responses(
            run_rate_limited_lookups(requests, "person_name", lookup, limits)
        )

    return resolve
