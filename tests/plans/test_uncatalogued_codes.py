"""Tests for uncatalogued code detection on skewed data, where a few codes have most plays."""

from collections import Counter

from showtally.plans.audience import quality
from tests.support import to_multiset, create_df, movie, record_input_sizes


def test_skewed_codes_are_resolved_once_and_all_plays_are_counted(spark, monkeypatch):
    code_pairs = [
        ("hit", "hit"),
        ("lost", "lost"),
        (None, "lost"),
        ("moved", None),
        ("both", "own"),
    ]
    rows = [(user % 700 - 100, *pair) for pair in code_pairs for user in range(2000)]
    plays = create_df(spark, "user_no long, media_code string, own_code string", rows)
    redirects = create_df(
        spark, "code_redirect", [("moved", "both"), ("both", None), ("both", "own")]
    )
    content = create_df(spark, "content_meta", [movie("hit")])

    input_sizes = record_input_sizes(monkeypatch, quality, "resolve_codes")
    uncatalogued = quality.find_uncatalogued_codes(plays, redirects, content)
    assert to_multiset(uncatalogued) == Counter(
        [
            ("lost", "unknown", 4000, 700),
            ("both", "needs_second_hop", 2000, 700),
            ("own", "unknown", 2000, 700),
        ]
    )
    assert input_sizes == [len(code_pairs)]
