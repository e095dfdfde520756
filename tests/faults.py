"""Fault injection helpers that simulate a job crashing at a chosen point."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest

from tillhouse.sources import files

_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopped_at(
    owner: object, name: str, when: Callable[..., bool] = lambda *_: True
) -> Iterator[None]:
    """Patch ``owner.name`` to raise if its positional arguments satisfy ``when``, and expect the block to fail."""
    original = getattr(owner, name)

    def inject_failure(*args, **kwargs):
        if when(*args):
            raise RuntimeError(_FAILURE_MESSAGE)
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_FAILURE_MESSAGE
    ):
        patch.setattr(owner, name, inject_failure)
        yield


def fail_before_commit(name: str):
    """Inject a failure after the table's data files are written but before it is marked as committed."""
    return stopped_at(
        files,
        "write_note",
        lambda spark, path, metadata: metadata
        and path.endswith(f"/{name}/_table.json"),
    )
