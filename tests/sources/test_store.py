from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from showtally.plans.cast.queries import image_cache_json
from showtally.sources.store import ConcurrentPublishError, Partitioning, Partitions
from showtally.sources.tables import Tables
from tests.support import to_multiset, create_df

DAYS = [date(2026, 3, day) for day in (1, 2, 3)]


def test_writes_are_visible_only_after_publish_with_snapshot_isolation(spark, store):
    first_draft = store.draft()
    first_draft.replace("numbers", spark.range(2))
    assert store.read("numbers", if_absent="id long").count() == 0
    snapshot = first_draft.publish().read("numbers")

    store.draft().replace("numbers", spark.range(100))
    second_draft = store.draft()
    second_draft.append("numbers", spark.range(3))
    second_draft.notes["load"] = 2
    second_draft.publish()
    assert (snapshot.count(), store.read("numbers").count()) == (2, 5)
    assert (store.current().number, store.current().notes) == (2, {"load": 2})


def test_concurrent_publish_rejects_stale_draft(store):
    stale_draft = store.draft()
    winning_draft = store.draft()
    winning_draft.notes["winner"] = "fast"
    winning_draft.publish()
    with pytest.raises(ConcurrentPublishError):
        stale_draft.publish()
    assert store.current().notes == {"winner": "fast"}


def test_finds_latest_version_after_old_manifests_are_deleted(store):
    for _ in range(5):
        store.draft().publish()
    for manifest in sorted(Path(store.root, "_versions").glob("*.json"))[:-1]:
        manifest.unlink()
        assert store.current().number == 5


def test_replace_partitions_overwrites_or_clears_only_selected_partitions(spark, store):
    by_day = Partitioning.by_date("day")
    schema = "day date, value string"
    draft = store.draft()
    draft.replace(
        "days", create_df(spark, schema, [(day, "old") for day in DAYS]), by_day
    )
    draft.publish()

    draft = store.draft()
    replacement = create_df(spark, schema, [(DAYS[1], "new")])
    draft.replace_partitions("days", replacement, Partitions(by_day, DAYS[1:]))
    assert to_multiset(draft.publish().read("days")) == Counter(
        [(DAYS[0], "old"), (DAYS[1], "new")]
    )


def test_compaction_preserves_rows_in_one_directory_per_partition(spark, store):
    df = create_df(spark, "day date, value int", [(day, 1) for day in DAYS])
    draft = store.draft()
    for _ in range(2):
        draft.append("days", df, Partitioning.by_date("day"))
    before = draft.publish()

    draft = store.draft()
    draft.compact("days")
    after = draft.publish()
    assert (len(before.paths("days")), len(after.paths("days"))) == (6, 3)
    assert to_multiset(after.read("days")) == to_multiset(df) + to_multiset(df)


def test_changing_bucket_count_preserves_rows(spark, store):
    draft = store.draft()
    draft.replace("numbers", spark.range(50), Partitioning.by_hash("id", 2))
    first_bucket = Partitions(Partitioning.by_hash("id", 4), [0])
    bucket_df = draft.publish().read("numbers", only=first_bucket)

    draft = store.draft()
    draft.replace_partitions("numbers", bucket_df, first_bucket)
    version = draft.publish()
    assert to_multiset(version.read("numbers")) == to_multiset(spark.range(50))
    assert 0 < version.read("numbers", only=first_bucket).count() < 25


def test_missing_table_reads_as_empty_and_corrupt_table_fails_unless_skipped(
    spark, tmp_path
):
    # Deliberately write a corrupt Parquet file.
    (tmp_path / "sync_state.parquet").write_text("this is not Parquet")
    tables = Tables(spark, str(tmp_path))
    assert tables.or_empty("sync_state", skip_damaged=True).collect() == []
    assert tables.or_empty("image_cache").collect() == []
    (tmp_path / "image_cache.parquet").write_text("this is not Parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        image_cache_json(spark, str(tmp_path))


def test_appends_are_compacted_in_groups_of_eight_without_data_loss(spark, store):
    paths_by_version = []
    for index in range(18):
        draft = store.draft()
        draft.append("numbers", spark.range(index, index + 1, numPartitions=1))
        paths_by_version.append(draft.publish().paths("numbers"))
    assert list(map(len, paths_by_version)) == [
        *range(1, 8),
        *range(1, 9),
        *range(2, 5),
    ]
    assert paths_by_version[-1][0] == paths_by_version[7][0]
    assert to_multiset(store.read("numbers")) == to_multiset(spark.range(18))
