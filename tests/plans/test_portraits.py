"""Tests for the portrait jobs, using a stub lookup instead of the search service."""

import json
import uuid
from collections import Counter

import pytest

from showtally.operators.lookup import CallLimits
from showtally.plans.cast import cache
from showtally.plans.cast.search import IMAGE_BASE_URL, make_live_resolver
from showtally.sources.store import Store
from tests.support import to_multiset, create_df

FAST_CALL_LIMITS = CallLimits(calls=1000, seconds=1, max_workers=2)


def _make_logging_lookup(log_dir):
    """Return a stub lookup that logs each call to `log_dir`.

    It finds a portrait for every name except 'Faceless' (no image) and 'Broken' (raises).
    """

    def search(request):
        name = request["person_name"]
        (log_dir / f"{uuid.uuid4().hex}.call").write_text(name)
        if name == "Broken" or f"query={name}&" not in request["request_url"]:
            raise ConnectionError(name)
        path = None if name == "Faceless" else f"/{name}.jpg"
        return 200, json.dumps({"results": [{"profile_path": path}]})

    return search


class FailingStore(Store):
    """Store that interrupts the job when it opens a draft for its second batch."""

    def draft(self):
        if self.current().number:
            raise InterruptedError
        return super().draft()


def _count_calls(log_dir) -> Counter:
    return Counter(path.read_text() for path in log_dir.glob("*.call"))


def test_second_refresh_retries_only_unresolved_names(spark, store, tmp_path):
    lookup = _make_logging_lookup(tmp_path)
    lineup = create_df(
        spark, "title string, status string", [("A ", "OnAir"), ("B", "soon")]
    )
    casts = [(" A", "Ann, Cached|Broken"), ("A", "Ann,Faceless"), ("B", "Unneeded")]
    report = create_df(spark, "title string, cast_info string", casts)
    initial_cache = create_df(
        spark, "image_cache", [("Cached", "kept"), ("Broken", ""), ("Gone", "")]
    )

    def refresh() -> cache.RefreshResult:
        image_cache = cache.load_saved_cache(store, initial_cache)
        return cache.refresh_cache(
            lineup,
            report,
            image_cache,
            make_live_resolver(lookup, FAST_CALL_LIMITS),
            store,
        )

    first, second = refresh(), refresh()
    assert [first.counts[name] for name in ("needed", "pending", "resolved_after")] == [
        4,
        3,
        2,
    ]
    assert set(to_multiset(first.entries.filter("failed"), "person_name")) == {
        ("Broken",)
    }
    assert _count_calls(tmp_path) == {"Ann": 1, "Broken": 2, "Faceless": 2}
    for run in (first, second):
        assert dict(cache.load_cache(spark, run.folder).collect()) == {
            "Ann": f"{IMAGE_BASE_URL}/Ann.jpg",
            "Cached": "kept",
            "Broken": None,
            "Faceless": None,
            "Gone": "",
        }


def test_interrupted_backfill_resumes_without_repeating_calls(spark, store, tmp_path):
    lookup = _make_logging_lookup(tmp_path)
    people = [f"P{index}" for index in range(12)]
    names = create_df(
        spark, "person_name string", [(name,) for name in [*people, "Cached"]]
    )
    image_cache = create_df(spark, "image_cache", [("Cached", "kept")])
    failing_store = FailingStore(spark, store.root)
    with pytest.raises(InterruptedError):
        cache.backfill_portraits(
            names,
            image_cache,
            lookup,
            failing_store,
            FAST_CALL_LIMITS,
            save_every_seconds=0.005,
        )
    assert 0 < len(_count_calls(tmp_path)) < len(people)
    (first_batch_path,) = store.current().paths(cache.LOOKUP_RESULTS_TABLE)

    results = cache.backfill_portraits(
        names, image_cache, lookup, store, FAST_CALL_LIMITS
    )
    assert store.current().paths(cache.LOOKUP_RESULTS_TABLE)[0] == first_batch_path
    assert to_multiset(results) == Counter(
        (name, f"{IMAGE_BASE_URL}/{name}.jpg", False) for name in people
    )
    assert _count_calls(tmp_path) == Counter(people)
