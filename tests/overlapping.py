"""Run independent tests concurrently on the shared Spark session.

On tiny inputs a Spark job spends most of its time waiting, so concurrency makes the suite several
times faster. A test is independent if it requests only the shared, read-only fixtures and its
own temporary directory. All other tests run sequentially, as does every test under `--pdb`.
"""

import inspect
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from showtally.sources.store import Store

SHARED_FIXTURES = {
    "spark",
    "folders",
    "small_dir",
    "medium_dir",
    "awkward_dir",
    "empty_dir",
}
MAX_CONCURRENT_TESTS = 5


class ConcurrentTestRunner:
    """A pytest plugin that submits tests to a thread pool and awaits each when pytest reaches it."""

    def __init__(self, request: pytest.FixtureRequest):
        self._request = request
        self._pool = ThreadPoolExecutor(MAX_CONCURRENT_TESTS)
        self._started: dict[pytest.Item, Future] = {}

    def start(self, item: pytest.Function) -> None:
        """Submit the test to the thread pool if it is an independent Spark test."""
        get_fixture = self._request.getfixturevalue
        params = item.callspec.params if hasattr(item, "callspec") else {}
        fixture_names = (
            inspect.signature(item.function).parameters.keys() - params.keys()
        )
        if "spark" not in fixture_names or not fixture_names <= SHARED_FIXTURES | {
            "tmp_path",
            "store",
        }:
            return
        tmp_dir = get_fixture("tmp_path_factory").mktemp("test")
        overrides = {
            "tmp_path": tmp_dir,
            "store": Store(get_fixture("spark"), str(tmp_dir / "store")),
        }
        fixtures = {
            name: overrides[name] if name in overrides else get_fixture(name)
            for name in fixture_names
        }
        self._started[item] = self._pool.submit(item.function, **params, **fixtures)

    def stop(self) -> None:
        """Cancel pending tests and wait for running tests to finish."""
        self._pool.shutdown(cancel_futures=True)

    @pytest.hookimpl(tryfirst=True)
    def pytest_pyfunc_call(self, pyfuncitem: pytest.Function) -> bool | None:
        if pyfuncitem not in self._started:
            return None
        self._started[pyfuncitem].result()
        return True
