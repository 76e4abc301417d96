"""Lookups and deliveries run in executor processes, so the test doubles log events to files."""

import json
import time
import tracemalloc
import uuid
from collections import Counter
from types import SimpleNamespace

import pytest
from showtally.operators.lookup import CallLimits, run_rate_limited_lookups
from tests.support import to_multiset, create_df


def test_rate_limit_is_enforced_across_workers(spark):
    names = create_df(spark, "name string", [(f"n{i}",) for i in range(20)])
    limits = CallLimits(calls=7, seconds=3, max_workers=3)
    responses = run_rate_limited_lookups(
        names, "name", lambda request: (200, str(time.time())), limits
    )
    call_times = sorted(float(row.response) for row in responses.collect())
    assert len(call_times) == 20
    assert (
        min(end - start for start, end in zip(call_times, call_times[7:]))
        > 0.9 * limits.seconds
    )


def test_errors_and_timeouts_are_isolated_per_call(spark):
    def lookup(request):
        if request["name"] == "slow":
            time.sleep(30)
        if request["name"] == "broken":
            # This dummy API key must not leak into the result.
            raise ConnectionError("refused: ?api_key=made-up")
        return 200, {"not": "text"} if request["name"] == "garbled" else request["name"]

    names = create_df(
        spark, "name string", [("slow",), ("broken",), ("garbled",), ("fine",)]
    )
    responses = run_rate_limited_lookups(
        names, "name", lookup, CallLimits(1000, timeout=3, max_workers=1)
    )
    assert set(to_multiset(responses)) == {
        ("slow", None, None, "TimeoutError"),
        ("broken", None, None, "ConnectionError"),
        ("garbled", None, None, "ArrowTypeError"),
        ("fine", 200, "fine", None),
    }


def _make_logging_connector(log_dir, connect_failures=0, fail_on_send=False):
    """Return a fake connect function that logs each event to a separate file."""
    attempts = []

    def log(event, payload=None):
        (log_dir / f"{uuid.uuid4().hex}.{event}").write_text(json.dumps(payload))

    def send(request):
        if fail_on_send:
            raise OSError("line dropped")
        log("sent", request)

    def connect():
        attempts.append(log("attempt"))
        if len(attempts) <= connect_failures:
            raise ConnectionRefusedError("busy")
        return SimpleNamespace(send=send, close=lambda: log("closed"))

    return connect


def _count_events(log_dir) -> Counter:
    return Counter(path.suffix[1:] for path in log_dir.iterdir())
