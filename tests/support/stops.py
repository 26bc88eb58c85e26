"""Fault injection for simulating a node failure at a chosen step of a job."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest

_MESSAGE = "stopped by the test"


@contextmanager
def stopped_at(
    owner: type, method: str, when: Callable[..., bool] = lambda *_, **__: True
) -> Iterator[None]:
    """Patch a method to raise on calls matching `when`, and expect that error from the block."""
    original = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if when(*args, **kwargs):
            raise RuntimeError(_MESSAGE)
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_MESSAGE
    ):
        patch.setattr(owner, method, inject_failure)
        yield
