"""Test the audience rules against hand-computed cases, and the jobs that persist their results."""

import csv
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from showtally.plans.audience import ingest, queries, reach, report
from showtally.plans.audience.queries import WINDOW, load_titled_plays
from showtally.plans.audience.window import ReportWindow
from showtally.plans.definitions import get_definition_sql
from showtally.sources.tables import Tables
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    to_multiset,
    get_executed_plan,
    create_df,
    make_march_timestamp,
    movie,
    make_play_row,
    run_sql,
    create_session,
    write_tables,
)


def test_window_includes_start_and_end_dates_in_local_time(spark, tmp_path):
    utc_times = ["2026-02-14-14", "2026-02-14-15", "2026-03-15-14", "2026-03-15-15"]
    log = [
        make_play_row(user, "a", make_march_timestamp(1), utc_time=utc_time)
        for user, utc_time in enumerate(utc_times)
    ]
    data_dir = write_tables(tmp_path, watch_log=log, content_meta=[movie("a")])
    assert set(to_multiset(queries.title_views(spark, data_dir))) == {
        ("a", 1, date(2026, 2, 15), 0),
        ("a", 2, date(2026, 3, 15), 23),
    }


def test_redirects_match_raw_code_and_resolve_one_hop(spark, tmp_path):
    episode = {"media_type": "EPISODE", "related_media_code": "a"}
    data_dir = write_tables(
        tmp_path,
        watch_log=[
            make_play_row(1, "moved", make_march_timestamp(1), **episode),
            make_play_row(2, "stays", make_march_timestamp(1), **episode),
        ],
        code_redirect=[("moved", "b"), ("b", "c"), ("a", "c")],
        content_meta=[movie("a"), movie("b"), movie("c")],
    )
    assert set(
        to_multiset(queries.title_views(spark, data_dir), "user_no", "title")
    ) == {(1, "b"), (2, "a")}


def test_viewer_changing_age_band_counts_in_both_and_unknown_viewer_only_in_denominator(
    spark, tmp_path
):
    monday_at_0 = make_march_timestamp(1, 15)
    tuesday_at_1 = make_march_timestamp(9, 16)
    log = [
        (1, "a", monday_at_0),
        (1, "a", tuesday_at_1),
        (2, "a", monday_at_0),
        (2, "b", make_march_timestamp(1)),
    ]
    data_dir = write_tables(
        tmp_path,
        watch_log=[make_play_row(*row) for row in log],
        user_profile=[(1, date(2006, 3, 5), "F")],
        content_meta=[
            movie("a", genre="Drama"),
            movie("a", casting=["X", None, "Y"]),
            movie("b"),
        ],
    )
    rows = queries.build_report(Tables(spark, data_dir), WINDOW, floor=1).collect()
    assert [(row.title, row.genre, row.cast_info) for row in rows] == [
        ("a", "", "X, Y"),
        ("a", "Drama", ""),
    ]
    for row in rows:
        assert (row.f10, row.f20, row.f30, row.reach, row.band) == (
            50.0,
            50.0,
            0.0,
            0,
            "소형",
        )
        assert row.hour_dist == "66.7|33.3" + "|0.0" * 22
        assert row.dow_dist == "66.7|33.3" + "|0.0" * 5


def test_reach_is_scored_among_all_titles_and_among_published_titles(spark):
    viewer_counts = [("a", 40), ("b", 10_000), ("c", 10_000), ("d", 400_000)]
    assert set(
        to_multiset(
            report.title_reach(
                create_df(spark, "title string, total_uv long", viewer_counts)
            )
        )
    ) == {
        ("a", 40, "소형", 0, None),
        ("b", 10_000, "소형", 33, 0),
        ("c", 10_000, "소형", 33, 0),
        ("d", 400_000, "대형", 100, 100),
    }


def test_demographic_shares_use_one_pruned_log_scan_and_no_python_udfs(
    spark, small_dir
):
    plan = get_executed_plan(queries.demographic_shares(spark, small_dir))
    (scan,) = [
        line for line in plan.splitlines() if "FileScan" in line and "utc_time" in line
    ]
    assert "loaded_at" not in scan and ">= 2026-02-14-15" in plan
    assert "Python" not in plan and "Cartesian" not in plan and "NestedLoop" not in plan


def test_plays_are_not_shuffled_by_code_when_size_estimate_exceeds_broadcast_threshold(
    spark, small_dir
):
    session = create_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"})
    plan = get_executed_plan(queries.title_views(session, small_dir))
    assert (
        plan.count("Exchange hashpartitioning")
        == plan.count("hashpartitioning(title")
        == 1
    )


def test_small_incremental_load_does_not_rewrite_stored_viewers(spark, tmp_path, store):
    log = [make_play_row(user, "a", make_march_timestamp(1)) for user in range(50)] + [
        make_play_row(1, "a", make_march_timestamp(6))
    ] * 2
    data_dir = write_tables(tmp_path / "data", watch_log=log, content_meta=[movie("a")])
    assert (
        queries.viewer_store_merge(
            spark, data_dir, [make_march_timestamp(5), None], store.root
        ).count()
        == 50
    )
    paths = store.current().paths(ingest.VIEWERS_TABLE)
    assert [spark.read.parquet(path).count() for path in paths] == [50, 1]


def test_report_is_unaffected_by_duplicate_and_reordered_input_rows(
    spark, awkward_dir, tmp_path
):
    duplicated_tables = {
        name: rows[::-1] + rows for name, rows in generate_edge_case_tables().items()
    }
    report_df = queries.audience_report(
        spark, write_tables(tmp_path, **duplicated_tables)
    )
    assert_same_rows(
        report_df, run_sql(get_definition_sql("audience_report"), awkward_dir)
    )


def test_rejects_window_of_ten_years_or_more():
    with pytest.raises(ValueError, match="looks back"):
        ReportWindow(date(2026, 3, 15), days=4000)


def test_export_is_sorted_by_viewer_count_and_overwritten_on_rerun(
    spark, small_dir, store
):
    queries.audience_report(spark, small_dir, floor=1, output=store.root)
    queries.audience_report(spark, small_dir, floor=30, output=store.root)
    (export_dir,) = store.current().paths(report.EXPORT_NAME)
    titles = []
    for path in sorted(Path(export_dir).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            reader = csv.DictReader(file)
            titles += [row["title"] for row in reader]
            assert reader.fieldnames == list(report.REPORT_COLUMNS)

    viewer_counts = dict(
        list(
            to_multiset(
                run_sql(get_definition_sql("title_reach"), small_dir),
                "title",
                "total_uv",
            )
        )
    )
    assert set(titles) == set(viewer_counts)
    assert titles == sorted(titles, key=lambda title: (-viewer_counts[title], title))


def test_ingest_is_idempotent(spark, tmp_path, store):
    log = [
        make_play_row(1, "a", make_march_timestamp(1, 14)),
        *[make_play_row(1, "a", make_march_timestamp(1, 15))] * 2,
    ]
    data_dir = write_tables(
        tmp_path,
        watch_log=[
            *log,
            make_play_row(2, "a", make_march_timestamp(1), utc_time="soon"),
        ],
    )
    queries.watch_log_ingest(spark, data_dir, store.root)
    summary = queries.watch_log_ingest(spark, data_dir, store.root)
    assert_same_rows(summary, run_sql(get_definition_sql("watch_log_ingest"), data_dir))
    assert store.current().partition_values(ingest.LOG_TABLE) == {
        "2026-03-01",
        "2026-03-02",
    }
    assert store.read(ingest.QUARANTINE_TABLE).first().utc_time == "soon"


def test_backfill_overwrites_only_requested_dates(spark, tmp_path, store):
    def backfill(num_users: int, report_dates: int):
        log = [
            make_play_row(user, "a", make_march_timestamp(1))
            for user in range(num_users)
        ]
        data_dir = write_tables(
            tmp_path / str(num_users), watch_log=log, content_meta=[movie("a")]
        )
        window = ReportWindow(date(2026, 3, 15), days=90)
        return queries.trailing_viewers_backfill(
            spark, data_dir, window, report_dates, store.root
        )

    backfill(num_users=1, report_dates=3)
    stored_rows = to_multiset(
        backfill(num_users=2, report_dates=1), "as_of", "total_uv"
    )
    assert sorted((as_of.day, uv) for as_of, uv in stored_rows.elements()) == [
        (13, 1),
        (14, 1),
        (15, 2),
    ]


def test_merge_resumes_from_first_unmerged_load(spark, tmp_path, store):
    def merge(name: str, log: list[dict], load_cutoffs: list):
        data_dir = write_tables(
            tmp_path / name, watch_log=log, content_meta=[movie("a")]
        )
        return to_multiset(
            queries.viewer_store_merge(spark, data_dir, load_cutoffs, store.root)
        )

    merge(
        "first",
        [make_play_row(1, "a", make_march_timestamp(3))],
        [make_march_timestamp(5)],
    )
    play_in_merged_load = make_play_row(9, "a", make_march_timestamp(3))
    late_play = make_play_row(1, "a", make_march_timestamp(1), delay_hours=200)
    expected = Counter([("a", 1, date(2026, 3, 1), date(2026, 3, 3), 1, 2)])
    assert (
        merge(
            "second", [play_in_merged_load, late_play], [make_march_timestamp(5), None]
        )
        == expected
    )
    assert merge("again", [play_in_merged_load, late_play], [None]) == expected


@pytest.mark.parametrize(("folder", "shortlist_size"), [("small", 32), ("awkward", 2)])
def test_reach_plan_matches_reference_greedy_algorithm(
    spark, folders, folder, shortlist_size
):
    data_dir = folders[folder]
    audiences = {}
    for title, user in to_multiset(
        run_sql(get_definition_sql("title_views"), data_dir), "title", "user_no"
    ):
        audiences.setdefault(title, set()).add(user)
    expected, reached_users = [], set()
    for step in range(1, 11):
        title = min(
            audiences, key=lambda name: (-len(audiences[name] - reached_users), name)
        )
        if incremental_reach := len(audiences[title] - reached_users):
            reached_users |= audiences[title]
            expected.append(
                (
                    step,
                    title,
                    len(audiences[title]),
                    incremental_reach,
                    len(reached_users),
                )
            )

    plays = load_titled_plays(Tables(spark, data_dir), WINDOW)
    assert to_multiset(
        reach.build_reach_plan(plays, shortlist_size=shortlist_size)
    ) == Counter(expected)


def test_reach_plan_is_empty_without_viewers(spark, empty_dir):
    assert queries.reach_plan(spark, empty_dir).isEmpty()
