"""Fault injection for interrupting a job at a chosen step."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest


@contextmanager
def stopping(owner: type, method: str, after: int = 0) -> Iterator[None]:
    """Patch a method to fail after `after` calls, and expect InterruptedError from the block."""
    original = getattr(owner, method)
    call_counter = count()

    def call_or_interrupt(*args, **kwargs):
        if next(call_counter) >= after:
            raise InterruptedError
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(owner, method, call_or_interrupt)
        yield
