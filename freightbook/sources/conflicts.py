"""Optimistic concurrency control for overlapping runs. A write states the store version it was
planned against and commits only if that version is still current; otherwise it is replanned.
"""

from collections.abc import Callable

MAX_ATTEMPTS = 10


class WriteConflict(RuntimeError):
    """Another run modified the store after this write was planned. Nothing was committed."""


def retry_on_conflict[Result](operation: Callable[[], Result]) -> Result:
    """Run a plan-and-write operation, retrying on conflict for up to ``MAX_ATTEMPTS`` attempts."""
    for _ in range(MAX_ATTEMPTS - 1):
        try:
            return operation()
        except WriteConflict:
            continue
    return operation()
