"""Helpers for testing long-running streaming queries."""

import time
from contextlib import contextmanager


@contextmanager
def running(queries):
    """Yield a function that runs each query in order on all available data; stop them on exit."""

    def process_all_available():
        for query in queries:
            query.processAllAvailable()

    try:
        yield process_all_available
    finally:
        for query in queries:
            query.stop()


def wait_until(condition, timeout_seconds=300):
    """Poll until the condition is true, failing on timeout."""
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.5)
