"""Check that every query with an exact result matches its reference SQL definition."""

import pytest

from showtally.cli.results import discover_queries
from showtally.plans.definitions import list_definition_names, get_definition_sql
from tests.support import assert_same_rows, run_sql

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if name in list_definition_names()
}


@pytest.mark.parametrize("folder", ["small", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, folders, name, folder):
    data_dir = folders[folder]
    assert_same_rows(
        QUERIES[name](spark, data_dir), run_sql(get_definition_sql(name), data_dir)
    )
