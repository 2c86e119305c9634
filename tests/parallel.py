"""Running the cases of a parametrised test side by side. On tables this small, one job keeps only one core busy."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor


def run_cases_concurrently(
    request, check: Callable[..., None]
) -> Iterator[Callable[..., None]]:
    """For a fixture: start ``check`` with the parameters of every selected test that uses the fixture.

    Yields a function that takes one test's parameters, waits for that case and raises what it raised.
    """
    cases = [
        test.callspec.params
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    started = {frozenset(case.items()): pool.submit(check, **case) for case in cases}
    yield lambda **case: started[frozenset(case.items())].result()
    pool.shutdown(cancel_futures=True)
