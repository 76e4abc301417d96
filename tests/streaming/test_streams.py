"""Streaming tests that stop each query, replay its last micro-batch and resume on new files."""

import os
from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from showtally.operators.lineage import materialize, materialize_as_parquet
from showtally.plans.audience.ingest import QUARANTINE_TABLE
from showtally.plans.audience.queries import WINDOW
from showtally.plans.definitions import get_definition_sql
from showtally.sources.retention import Retention
from showtally.sources.schemas import TABLES
from showtally.sources.store import Partitioning
from showtally.sources.tables import Tables
from showtally.streaming import hourly, portraits, sessions, shares, views
from showtally.streaming.runner import await_all, read_landing_stream, start_stream
from tests.awkward_tables import INVALID_TIMESTAMPS, generate_edge_case_tables
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    to_multiset,
    create_df,
    lines,
    make_march_timestamp,
    movie,
    make_play_row,
    run_sql,
)

EDGE_CASE_TABLES = generate_edge_case_tables()


def _run_stream_with_crash(
    store, table: str, batches: list[list[dict]], start_query, *args
) -> None:
    """Feed batches to `start_query(stream, *args, store)`, simulating a crash after the first."""
    landing_dir = Path(store.root).with_name("landing")
    landing_dir.mkdir()

    def write_batch(index: int) -> None:
        path = landing_dir / f"{index}.parquet"
        pq.write_table(create_arrow_table(TABLES[table], batches[index]), path)
        os.utime(path, (make_march_timestamp(20).timestamp() + index,) * 2)

    def process_available() -> None:
        stream = read_landing_stream(
            store.spark, str(landing_dir), table, files_per_batch=1
        )
        await_all(start_query(stream, *args, store))

    write_batch(0)
    process_available()
    # Simulate a crash after the batch is published but before Spark commits it to the checkpoint.
    for commits_dir in Path(store.root).glob("**/_checkpoint/commits"):
        last_commit = max(commits_dir.glob("[0-9]*")).name
        for path in (commits_dir / last_commit, commits_dir / f".{last_commit}.crc"):
            path.unlink()
    for index in range(1, len(batches)):
        write_batch(index)
    process_available()


def _split_into_thirds(rows: list[dict]) -> list[list[dict]]:
    size = len(rows) // 3
    return [rows[:size], rows[size:-size], rows[-size:]]


def test_views_are_appended_exactly_once_and_invalid_timestamps_quarantined(
    spark, awkward_dir, store
):
    tables = Tables(spark, awkward_dir)
    lookups = tables["code_redirect"], tables["content_meta"]
    watch_log = sorted(EDGE_CASE_TABLES["watch_log"], key=lambda row: row["loaded_at"])
    _run_stream_with_crash(
        store, "watch_log", _split_into_thirds(watch_log), views.stream_views, *lookups
    )

    assert_same_rows(
        views.read_views(store), run_sql(get_definition_sql("all_views"), awkward_dir)
    )
    malformed = Counter(
        (row["utc_time"],) for row in watch_log if row["utc_time"] in INVALID_TIMESTAMPS
    )
    assert to_multiset(store.read(QUARANTINE_TABLE), "utc_time") == malformed


def test_shares_match_batch_result_regardless_of_arrival_order(
    spark, awkward_dir, store
):
    tables = Tables(spark, awkward_dir)
    lookups = tables["code_redirect"], tables["content_meta"], tables["user_profile"]
    watch_log = Random(5).sample(
        EDGE_CASE_TABLES["watch_log"], len(EDGE_CASE_TABLES["watch_log"])
    )
    _run_stream_with_crash(
        store,
        "watch_log",
        _split_into_thirds(watch_log),
        shares.stream_shares,
        *lookups,
        WINDOW,
    )

    expected = run_sql(get_definition_sql("demographic_shares"), awkward_dir)
    assert_same_rows(shares.read_shares(store), expected)
    with pytest.raises(ValueError, match="one store per window"):
        shares.stream_shares(tables["watch_log"], *lookups, WINDOW.shifted(1), store)


def test_hourly_viewers_include_plays_up_to_three_days_late(spark, store):
    redirects = create_df(spark, "code_redirect", [("old", "a")])
    content = create_df(spark, "content_meta", [movie("a")])
    batches = [
        [
            make_play_row(1, "a", make_march_timestamp(1)),
            make_play_row(9, "a", make_march_timestamp(1), utc_time="2037-01-01-00"),
        ],
        [
            make_play_row(1, "old", make_march_timestamp(1), delay_hours=30),
            make_play_row(1, "a", make_march_timestamp(4), delay_hours=0),
        ],
        [
            make_play_row(2, "a", make_march_timestamp(1), delay_hours=72),
            make_play_row(3, "a", make_march_timestamp(1), delay_hours=72.01),
        ],
    ]
    _run_stream_with_crash(
        store, "watch_log", batches, hourly.stream_hourly_viewers, redirects, content
    )

    expected = [("a", date(2026, 3, 1), 9, 2), ("a", date(2026, 3, 4), 9, 1)]
    assert to_multiset(hourly.read_hourly_viewers(store)) == Counter(expected)
    quarantined = store.read(hourly.UNTIMELY_PLAYS)
    assert to_multiset(quarantined, "user_no") == Counter([(3,), (9,)])


def test_plays_in_out_of_order_file_are_counted_or_quarantined(spark, store):
    lookups = create_df(spark, "code_redirect", []), create_df(
        spark, "content_meta", [movie("a")]
    )
    batches = [
        [make_play_row(1, "a", make_march_timestamp(day)) for day in (1, 14, 20)],
        [
            make_play_row(user, "a", make_march_timestamp(day))
            for day in (1, 14)
            for user in (1, 2)
        ],
    ]
    _run_stream_with_crash(
        store, "watch_log", batches, hourly.stream_hourly_viewers, *lookups
    )
    counts = hourly.read_hourly_viewers(store).selectExpr("day(local_date)", "uv")
    assert dict(counts.collect()) == {1: 1, 14: 2, 20: 1}
    quarantined = to_multiset(
        store.read(hourly.UNTIMELY_PLAYS), "user_no", "local_date", "loaded_in_time"
    )
    assert quarantined == Counter((user, date(2026, 3, 1), True) for user in (1, 2))


def test_long_running_stream_bounds_storage_and_deletes_only_its_own_files(
    spark, tmp_path, store
):
    external_dir = str(tmp_path / "given")
    landing_dir = tmp_path / "landing"
    spark.range(3).write.parquet(external_dir)
    landing_dir.mkdir()
    for index in range(20):
        pq.write_table(
            create_arrow_table(TABLES["image_cache"], [(str(index),)]),
            landing_dir / f"{index}",
        )
    store = replace(store, retention=Retention(2)).adopting(
        "latest", external_dir, spark.range(0).schema
    )
    dir_counts, temp_files, base_versions = [], [], []

    def process_batch(batch, draft):
        staged = materialize_as_parquet(materialize(batch))
        draft.append("all", staged, Partitioning.by_hash("person_name", 2))
        draft.replace("latest", staged)
        temp_files.extend(staged.inputFiles())
        base_versions.append(draft.base)
        dir_counts.append(len(list(Path(store.root).glob("*/run=*"))))

    await_all(
        start_stream(
            read_landing_stream(spark, str(landing_dir), "image_cache", 1),
            store,
            process_batch,
        )
    )
    assert (
        max(dir_counts) <= 13
        and len(list(Path(store.root).glob("_versions/*.json"))) == 2
    )
    assert not any(Path(urlparse(file).path).exists() for file in temp_files)
    assert (store.read("all").count(), base_versions[-1].read("all").count()) == (
        20,
        19,
    )
    assert spark.read.parquet(external_dir).count() == 3


def test_late_play_merges_two_sessions_across_midnight(spark, store):
    def make_plays(user: int, *hours: int, delay_hours: float = 1) -> list[dict]:
        return [
            make_play_row(user, "any", make_march_timestamp(1, hour), delay_hours)
            for hour in hours
        ]

    batches = [
        make_plays(1, 13, 14, 14, 16) + make_plays(2, 0, 2),
        make_plays(1, 15, delay_hours=40),
        make_plays(2, 1, delay_hours=80) + make_plays(1, 100),
    ]
    _run_stream_with_crash(store, "watch_log", batches, sessions.stream_sessions)
    assert sorted(to_multiset(sessions.read_sessions(store)).elements()) == [
        (1, date(2026, 3, 1), 22, 4),
        (1, date(2026, 3, 5), 13, 1),
        (2, date(2026, 3, 1), 9, 1),
        (2, date(2026, 3, 1), 11, 1),
    ]


def test_resolved_names_are_not_looked_up_again(spark, store):
    lookup_counts = Counter()

    def resolve(names):
        lookup_counts.update(row.person_name for row in names.collect())
        return names.selectExpr(
            "person_name", "nullif(person_name, 'Faceless') AS image_url"
        )

    cache = create_df(
        spark, "image_cache", [("Cached", "kept"), ("Faceless", ""), ("Other", "")]
    )
    on_air = {"status": "ONAIR", "cast_names": "Ann, Cached|Faceless"}
    batches = [
        lines(1, on_air),
        lines(2, on_air, {"status": " onair", "cast_names": "Padded"}),
    ]
    _run_stream_with_crash(
        store, "lineup_rows", batches, portraits.stream_portraits, cache, resolve
    )

    assert lookup_counts == {"Ann": 1, "Faceless": 2}
    stored = dict(store.read(portraits.CACHE_TABLE).collect())
    assert stored == {"Ann": "Ann", "Cached": "kept", "Faceless": None, "Other": ""}
