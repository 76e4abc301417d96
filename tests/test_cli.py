"""End-to-end tests for CLI workflows."""

import csv
import json
import shutil
from pathlib import Path

import pytest

from showtally.cli import build_parser, main
from showtally.plans.definitions import get_definition_sql
from tests.support import to_multiset, run_sql

AS_OF_ARGS = ("--as-of", "2026-03-15")


@pytest.fixture
def command(spark, small_dir, store, capsys):
    """Provide a CLI runner that uses the small dataset, asserts success and returns stdout."""

    def run(*args: str) -> str:
        assert main([*args, "--data", small_dir, "--output", store.root]) == 0
        return capsys.readouterr().out.strip()

    return run


def _read_csv_rows(directory: str) -> list[dict]:
    rows = []
    for path in sorted(Path(directory).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file)
    return rows


def test_report_defaults_to_10000_min_viewers_and_28_days():
    args = build_parser().parse_args(["report", "--data", "in", "--output", "out"])
    assert (args.floor, args.days) == (10_000, 28)


def test_refresh_portraits_uses_exported_report(command, small_dir):
    report_path = command("report", *AS_OF_ARGS, "--floor", "30")
    (output_file,) = Path(command("refresh-portraits", "--report", report_path)).glob(
        "part-*"
    )
    expected = to_multiset(
        run_sql(get_definition_sql("cast_image_refresh"), small_dir),
        "person_name",
        "image_url",
    )
    assert json.loads(output_file.read_text(encoding="utf-8")).items() == set(expected)


def test_top_titles_exports_ranking_csv(command):
    first_row, *_ = _read_csv_rows(command("top-titles", *AS_OF_ARGS))
    assert list(first_row) == [
        "gender",
        "age",
        "rank",
        "title",
        "main_genre",
        "sub_genre",
    ]
    assert (first_row["gender"], first_row["age"], first_row["rank"]) == ("F", "", "1")


def test_sync_dry_run_writes_nothing_and_migrate_drops_deprecated_columns(
    command, store
):
    assert "accepted" in command("sync", "ranking", "--dry-run")
    assert not Path(store.root).exists()
    assert command("migrate", "ranking") == "dropped ['old_content'], added []"


def test_check_files_reports_column_count_mismatch(spark, tmp_path, capsys):
    push_dir = tmp_path / "7" / "20260301T050000Z_42"
    push_dir.mkdir(parents=True)
    (push_dir / "rank.csv").write_text("rank,title\n1,A\n")
    (push_dir / "lineup.csv").write_text("title,cast\nA,Ann, Bo\n")
    assert main(["check-files", str(tmp_path)]) == 1
    stdout = capsys.readouterr().out
    assert "lineup" in stdout and "ranking" not in stdout and "settings" not in stdout


def test_published_lists_query_output(command, store, capsys):
    output_dir = command("query", "title_tags")
    main(["published", store.root])
    assert capsys.readouterr().out == f"version 1\ntitle_tags\t{output_dir}\n"


def test_stream_processes_available_data_and_stops(command, small_dir, store, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    shutil.copy(Path(small_dir, "watch_log.parquet"), landing_dir)
    command("stream", "sessions", "--landing", str(landing_dir))
    assert not store.read("sessions").isEmpty()
