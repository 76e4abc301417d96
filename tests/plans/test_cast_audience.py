"""Test cast audiences when some titles have both a large cast and a large audience."""

from collections import Counter

from showtally.operators import bitmaps
from showtally.plans.audience.groups import compute_cast_audience
from showtally.plans.audience.plays import build_audience_bitmaps
from tests.support import to_multiset, create_df, movie, record_input_sizes


def test_large_audience_is_not_replicated_per_cast_member(spark, monkeypatch):
    casts = {"": range(300), "News": range(200, 320), "Gala": range(0, 340, 5)}
    viewers = {
        "": range(0, 64_000, 64),
        "News": range(0, 9600, 96),
        "Gala": range(-480, 960, 48),
    }
    for person in range(350):
        casts[f"Solo {person}"], viewers[f"Solo {person}"] = [person], [
            person,
            10**6,
            96 * 99,
        ]
    content = [
        movie(title, casting=list(map(str, cast))) for title, cast in casts.items()
    ]
    plays = [
        (title, user)
        for title, title_viewers in viewers.items()
        for user in title_viewers
    ]
    expected = Counter()
    for person in range(350):
        titles = [title for title, cast in casts.items() if person in cast]
        expected[
            str(person),
            len(titles),
            len(set().union(*map(viewers.get, titles))),
            titles[0],
        ] = 1

    union_input_sizes = record_input_sizes(monkeypatch, bitmaps, "unite")
    audiences = build_audience_bitmaps(
        create_df(spark, "title string, user_no long", plays)
    )
    assert (
        to_multiset(
            compute_cast_audience(audiences, create_df(spark, "content_meta", content))
        )
        == expected
    )
    assert sum(union_input_sizes) < len(plays)
