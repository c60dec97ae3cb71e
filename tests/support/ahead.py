"""Prefetch a test module's query results in background threads."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

# On small tables, query time is dominated by planning, which uses only one core.
_MAX_CONCURRENT_QUERIES = 4


def prefetch_results(
    request: pytest.FixtureRequest, param_name: str, func: Callable
) -> Iterator[dict[object, Future]]:
    """Submit ``func`` for each selected test's ``param_name`` value and yield the futures by value. Use in a module-scoped fixture."""
    values = [
        item.callspec.params[param_name]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(_MAX_CONCURRENT_QUERIES)
    yield {value: pool.submit(func, value) for value in values}
    pool.shutdown(cancel_futures=True)
