"""Per-row lookups against a rate-limited external service."""

import queue
import sys
import threading
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Lookup = Callable[[Mapping[str, Any]], tuple[int | None, str | None]]
"""Takes a request row and returns the HTTP status and the body. It may raise or hang."""


@dataclass(frozen=True)
class CallLimits:
    """A rate limit of `calls` per `seconds` across workers, and a per-call `timeout` in seconds."""

    calls: int = 40
    seconds: float = 10.0
    timeout: float = 10.0
    max_workers: int = 4

    def __post_init__(self):
        if min(self.calls, self.seconds, self.timeout, self.max_workers) <= 0:
            raise ValueError(f"limits must be positive: {self}")

    @property
    def workers(self) -> int:
        """The number of tasks that share the rate limit."""
        return min(self.max_workers, self.calls)

    @property
    def pause(self) -> float:
        """The minimum interval between a worker's calls, in seconds."""
        return self.seconds / (self.calls // self.workers)


def run_rate_limited_lookups(
    requests: DataFrame, key: str, lookup: Lookup, limits: CallLimits
) -> DataFrame:
    """Call `lookup` per request and return the string `key`, `http_status`, `response` and `error`.

    A call that raises or times out sets only `error` and does not fail the job. The calls are
    repeated every time the result is evaluated, so materialize it before reusing it.
    """
    if requests.sparkSession.conf.get("spark.speculation", "false").lower() == "true":
        raise RuntimeError(
            "turn off spark.speculation: duplicate tasks would exceed the limit"
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Throttle the first call too, so that a retried task stays within the rate limit.
        last_call_time = time.monotonic()
        for batch in batches:
            results = []
            for request in batch.to_pylist():
                time.sleep(max(0.0, last_call_time + limits.pause - time.monotonic()))
                last_call_time = time.monotonic()
                results.append(_call_with_timeout(lookup, request, limits.timeout))
            columns = zip(zip(*results), (pa.int32(), pa.string(), pa.string()))
            yield pa.record_batch(
                [batch[key], *(pa.array(values, dtype) for values, dtype in columns)],
                names=[key, "http_status", "response", "error"],
            )

    schema = f"{key} string, http_status int, response string, error string"
    return requests.repartition(limits.workers, key).mapInArrow(
        process_partition, schema
    )


def _call_with_timeout(
    lookup: Lookup, request: Mapping[str, Any], timeout: float
) -> tuple:
    """Return (status, body, error) for one call. On timeout, its daemon thread is left running."""
    result_queue = queue.SimpleQueue()

    def run() -> None:
        try:
            status, body = lookup(request)
            # A response of the wrong type must fail this call only, not the whole batch.
            result_queue.put(
                (pa.scalar(status, pa.int32()), pa.scalar(body, pa.string()), None)
            )
        except Exception as error:
            # Record only the exception type, because HTTP error messages may contain credentials.
            result_queue.put((None, None, type(error).__name__))

    threading.Thread(target=run, daemon=True).start()
    try:
        return result_queue.get(timeout=timeout)
    except queue.Empty:
        return None, None, "TimeoutError"
