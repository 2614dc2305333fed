"""Fault injection for simulating a job crash at a chosen point."""

from itertools import count
from unittest.mock import patch


class Stopped(Exception):
    """Raised to simulate a job crash."""


def inject_failure(target, attribute: str, call: int = 1, after: bool = False):
    """Return a patch that raises `Stopped` on call number `call`, running the original first only if `after` is set."""
    original = getattr(target, attribute)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stopped(attribute)

    return patch.object(target, attribute, wrapper)
