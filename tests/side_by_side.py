"""Run the cases of a parametrized test concurrently, since each one's Spark jobs are small."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager


@contextmanager
def started(request, check):
    """Submit ``check`` for every selected test that uses the calling module-scoped fixture.

    Yields a function that takes a test's parameters and waits for the result of its check.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    cases = [test.callspec.params for test in tests]
    executor = ThreadPoolExecutor(5)
    futures = {
        frozenset(params.items()): executor.submit(check, **params) for params in cases
    }
    try:
        yield lambda **params: futures[frozenset(params.items())].result()
    finally:
        executor.shutdown(cancel_futures=True)
