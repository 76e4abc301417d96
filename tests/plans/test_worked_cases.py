"""Business rule tests on small inputs, with expected results computed by hand instead of SQL."""

from datetime import date

from showtally.plans.audience import queries as audience
from showtally.plans.audience.edits import apply_report_edits, read_edited_report
from showtally.plans.cast import queries as cast
from showtally.plans.catalog import queries as catalog
from showtally.plans.models import queries as models
from showtally.plans.ranking import queries as ranking
from tests.support import (
    to_multiset,
    create_df,
    lines,
    make_march_timestamp,
    movie,
    make_play_row,
    make_push_row,
    write_tables,
)

ROW_WITH_CODE = {"title": "C", "poster_url": "https://img.primary.example/P7.jpg"}


def _write_four_lineups(data_dir) -> str:
    """Write four lineup pushes whose IDs decrease over time.

    The second push is rejected, and title B is absent from the third.
    """
    rows = [
        *lines(9, {"title": "A", "status": "soon", "episodes": "8", "is_special": "1"}),
        {"push_id": 9, "line_no": 5, "title": "B", "episodes": "3"},
        *lines(8, "A", "a"),
        *lines(7, {"title": "A", "is_special": "yes"}, " C"),
        *lines(6, {"title": "A", "is_special": "1"}, "B", ROW_WITH_CODE),
    ]
    pushes = [make_push_row(push_id, 1, 10 - push_id) for push_id in (9, 8, 7, 6)]
    return write_tables(data_dir, feed_pushes=pushes, lineup_rows=rows)


def test_status_period_ends_on_status_change_or_entry_removal(spark, tmp_path):
    periods = catalog.catalog_status_history(spark, _write_four_lineups(tmp_path))
    assert set(
        to_multiset(periods, "slug", "status", "valid_from", "valid_to", "push_count")
    ) == {
        ("t-a", "soon", make_march_timestamp(1), make_march_timestamp(3), 1),
        ("t-a", "onair", make_march_timestamp(3), None, 2),
        ("t-b", "onair", make_march_timestamp(1), make_march_timestamp(3), 1),
        ("t-b", "onair", make_march_timestamp(4), None, 1),
        ("t-c", "onair", make_march_timestamp(3), make_march_timestamp(4), 1),
        ("p7", "onair", make_march_timestamp(4), None, 1),
    }


def test_field_changes_compare_only_normalized_values_of_retained_entries(
    spark, tmp_path
):
    changes = catalog.catalog_field_changes(spark, _write_four_lineups(tmp_path))
    assert set(
        to_multiset(changes, "push_id", "slug", "field_name", "old_value", "new_value")
    ) == {
        (7, "t-a", "status", "soon", "onair"),
        (7, "t-a", "episodes", "8", None),
    }


def test_adding_poster_code_changes_entry_key(spark, tmp_path):
    changes = catalog.catalog_key_changes(spark, _write_four_lineups(tmp_path))
    columns = "push_id", "old_slug", "new_slug", "title", "cause"
    assert set(to_multiset(changes, *columns)) == {(6, "t-c", "p7", "C", "gained_code")}


def test_replay_carries_episode_count_forward_until_entry_is_removed(spark, tmp_path):
    items = catalog.catalog_push_replay(spark, _write_four_lineups(tmp_path))
    expected = {("t-a", 9, 8), ("t-b", 6, None), ("p7", 6, None)}
    assert set(to_multiset(items, "slug", "since_push_id", "episodes")) == expected


def test_funnel_assigns_first_matching_outcome_to_each_log_row(spark, tmp_path):
    watch_log = [
        make_play_row(None, "a", make_march_timestamp(1), utc_time="soon"),
        make_play_row(None, "a", make_march_timestamp(16)),
        make_play_row(None, "a", make_march_timestamp(1), media_type="CLIP"),
        make_play_row(None, "a", make_march_timestamp(1), log_type_cnt={"01": 0}),
        make_play_row(None, "gone", make_march_timestamp(1)),
        *(
            make_play_row(1, code, make_march_timestamp(1))
            for code in ("gone", "old", "a", "a")
        ),
    ]
    data_dir = write_tables(
        tmp_path,
        watch_log=watch_log,
        code_redirect=[("old", "a"), ("old", "gone")],
        content_meta=[movie("a"), movie("a", "also")],
    )
    assert set(to_multiset(audience.watch_log_funnel(spark, data_dir))) == {
        ("MOVIE", "bad_stamp", 1),
        ("MOVIE", "outside_window", 1),
        ("CLIP", "other_type", 1),
        ("MOVIE", "not_started", 1),
        ("MOVIE", "no_user", 1),
        ("MOVIE", "no_title", 1),
        ("MOVIE", "redirected", 1),
        ("MOVIE", "direct", 2),
    }


def _make_ranking_rows(push_id: int, titles: str) -> list[dict]:
    return lines(
        push_id,
        *(
            {"rank_text": str(rank), "title": title}
            for rank, title in enumerate(titles, 1)
        )
    )


def test_ranking_moves_compare_best_ranks_and_skip_rejected_pushes(spark, tmp_path):
    pushes = [make_push_row(push_id, 1, push_id) for push_id in (1, 2, 3)]
    rows = _make_ranking_rows(1, "ABCD") + _make_ranking_rows(3, "BACEB")
    data_dir = write_tables(tmp_path, feed_pushes=pushes, ranking_rows=rows)
    moves = ranking.ranking_moves(spark, data_dir)
    assert set(to_multiset(moves, "title", "previous_rank", "rank_no", "movement")) == {
        ("A", 1, 2, "down"),
        ("B", 2, 1, "up"),
        ("C", 3, 3, "same"),
        ("D", 4, None, "out"),
        ("E", None, 4, "new"),
    }


def test_genre_is_inherited_only_when_title_changes(spark, tmp_path):
    slots = [
        ("mf-all-01", "Old", "Drama"),
        ("mf-all-02", "B", "Drama"),
        ("mf-all-03", "Old", ""),
    ]
    target = [
        {"item_id": slug, "site_id": 1, "slug": slug, "title": title, "genre": genre}
        for slug, title, genre in slots
    ]
    data_dir = write_tables(
        tmp_path,
        feed_pushes=[make_push_row(1, 1, 1)],
        ranking_rows=_make_ranking_rows(1, "ABC"),
        ranking_target=target,
    )
    inherited = ranking.ranking_inherited_genres(spark, data_dir)
    columns = "slug", "title", "previous_title", "genre"
    assert set(to_multiset(inherited, *columns)) == {("mf-all-01", "A", "Old", "Drama")}


def test_spelling_variants_merge_under_most_watched_title(spark, tmp_path):
    viewers_by_code = {"Moon": [1, 2], " moon": [2, 3, 4], "Sun": [1]}
    watch_log = [
        make_play_row(user, code, make_march_timestamp(1))
        for code, users in viewers_by_code.items()
        for user in users
    ]
    data_dir = write_tables(
        tmp_path, watch_log=watch_log, content_meta=list(map(movie, viewers_by_code))
    )
    variants = audience.title_spelling_variants(spark, data_dir)
    expected = {("Moon", 2, " moon", 4), (" moon", 3, " moon", 4)}
    assert (
        set(to_multiset(variants, "title", "total_uv", "main_title", "merged_uv"))
        == expected
    )


def test_unused_cache_entry_suggests_likely_cast_name(spark, tmp_path):
    cache = [("Ann", "u"), ("ANN ", "u"), ("Gone", "")]
    data_dir = write_tables(
        tmp_path, image_cache=cache, content_meta=[movie("a", casting=["Ann"])]
    )
    unused = to_multiset(
        cast.image_cache_unused(spark, data_dir),
        "person_name",
        "resolved",
        "likely_name",
    )
    assert set(unused) == {("ANN ", True, "Ann"), ("Gone", False, None)}


def _write_profile_tables(data_dir) -> str:
    birth_date = date(1996, 3, 15)
    later_birth_date = date(1996, 3, 16)
    profiles = [
        *[(1, birth_date, "F")] * 2,
        *[(2, birth_date, "F"), (2, later_birth_date, "M")],
        *[(3, birth_date, "M"), (3, None, None)],
        (4, date(1900, 1, 1), "f"),
        (5, later_birth_date, "M"),
        (7, birth_date, "M"),
    ]
    watch_log = [
        make_play_row(user, "a", make_march_timestamp(1)) for user in range(1, 7)
    ]
    return write_tables(
        data_dir, watch_log=watch_log, user_profile=profiles, content_meta=[movie("a")]
    )


def test_gender_label_requires_consistent_profiles(spark, tmp_path):
    users = models.viewer_gender_model(spark, _write_profile_tables(tmp_path))
    unlabeled = {(user, None, "unknown") for user in (2, 3, 4, 6)}
    labeled = {(1, "F", "train"), (5, "M", "test")}
    assert set(to_multiset(users, "user_no", "label", "role")) == labeled | unlabeled


def test_age_label_requires_single_plausible_birth_date(spark, tmp_path):
    users = models.viewer_age_model(spark, _write_profile_tables(tmp_path))
    unlabeled = {(user, None, "unknown") for user in (2, 3, 4, 6)}
    labeled = {(1, 30, "train"), (5, 29, "test")}
    assert set(to_multiset(users, "user_no", "age", "role")) == labeled | unlabeled


def test_applies_report_edits_from_csv_export(spark, tmp_path):
    (tmp_path / "edited.csv").write_text(
        "title,band,branded,cast_info\r\n"
        'A,x, 1 ,"Ann:first, Bo:lead, Gone:x"\r\n'
        'A,x,0,"Ann:old, Ann : queen: wise , Bo:, :none"\r\n'
        "b,x,1,Cy:extra\r\n"
    )
    rows = [("A", 0, "Bo , Ann,Cy"), ("B", 0, "Cy"), ("C", 0, "")]
    report = create_df(spark, "title string, branded int, cast_info string", rows)
    updated_report = apply_report_edits(
        report, read_edited_report(spark, str(tmp_path))
    )
    assert set(to_multiset(updated_report)) == {
        ("A", 1, "Bo :lead, Ann:queen: wise,Cy"),
        *rows[1:],
    }
