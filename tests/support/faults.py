"""Fault injection helpers that simulate a job crashing at a chosen point."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

import pytest

_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def _inject_failure(owner: object, name: str, replacement: Callable) -> Iterator[None]:
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_FAILURE_MESSAGE
    ):
        patch.setattr(owner, name, replacement)
        yield


def inject_failure_before(
    owner: object, name: str, when: Callable[..., bool] | None = None
) -> AbstractContextManager:
    """Inject and expect a failure before an ``owner.name`` call whose arguments satisfy ``when``."""
    original = getattr(owner, name)

    def fail_before_call(*args, **kwargs):
        if when is None or when(*args, **kwargs):
            raise RuntimeError(_FAILURE_MESSAGE)
        return original(*args, **kwargs)

    return _inject_failure(owner, name, fail_before_call)


def inject_failure_after(owner: object, name: str) -> AbstractContextManager:
    """Inject and expect a failure right after the first call to ``owner.name`` completes."""
    original = getattr(owner, name)

    def fail_after_call(*args, **kwargs):
        original(*args, **kwargs)
        raise RuntimeError(_FAILURE_MESSAGE)

    return _inject_failure(owner, name, fail_after_call)
