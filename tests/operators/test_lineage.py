from pathlib import Path
from urllib.parse import urlparse

import pytest

from showtally.operators.lineage import scratch_released, materialize_as_parquet


def _any_file_exists(files: list[str]) -> bool:
    return any(Path(urlparse(file).path).exists() for file in files)


def test_retained_table_outlives_inner_scope_but_not_outer_scope(spark):
    with scratch_released(spark):
        with scratch_released(spark):
            intermediate_df = materialize_as_parquet(spark.range(3))
            retained_df = materialize_as_parquet(intermediate_df, lasting=True)
        assert not _any_file_exists(intermediate_df.inputFiles())
        result_df = materialize_as_parquet(retained_df, lasting=True)
    assert not _any_file_exists(retained_df.inputFiles())
    assert _any_file_exists(result_df.inputFiles()) and result_df.count() == 3


def test_scope_deletes_only_its_own_tables_on_error(spark):
    existing_df = materialize_as_parquet(spark.range(3))
    with pytest.raises(ZeroDivisionError), scratch_released(spark):
        intermediate_df = materialize_as_parquet(existing_df)
        raise ZeroDivisionError
    assert (
        not _any_file_exists(intermediate_df.inputFiles()) and existing_df.count() == 3
    )
