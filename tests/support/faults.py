"""Fault injection to simulate a node failure at a chosen point in a job."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest


@contextmanager
def stopped_after(owner, method, n_calls):
    """Patch `method` of class `owner` to raise once `n_calls` calls complete, and assert the block raises that error."""
    original, results = getattr(owner, method), []

    def call_and_maybe_raise(*args, **kwargs):
        results.append(original(*args, **kwargs))
        if len(results) == n_calls:
            raise RuntimeError("stopped on purpose")
        return results[-1]

    with patch.object(owner, method, call_and_maybe_raise), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
