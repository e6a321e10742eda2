"""Helper for running the cases of a slow parametrized test concurrently."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_cases(
    request: pytest.FixtureRequest, test_fn: Callable, check_fn: Callable
) -> dict[tuple, Future]:
    """Run ``check_fn`` for each selected case of ``test_fn``. Return futures keyed by parameters.

    On small inputs Spark's runtime is dominated by planning, which uses only one core per query.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_fn
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {tuple(case.values()): pool.submit(check_fn, **case) for case in cases}
