"""Fault injection helpers for failing a job at a chosen step."""

from __future__ import annotations

from contextlib import AbstractContextManager
from itertools import count
from unittest.mock import patch


class SimulatedCrash(RuntimeError):
    """Raised to simulate a crash of the whole application."""


def inject_failure_after(
    target: object, attribute: str, *, call: int = 1
) -> AbstractContextManager:
    """Patch a function to run normally and then raise, from call number ``call`` onwards."""
    original = getattr(target, attribute)
    call_counter = count(1)

    def call_then_raise(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) >= call:
            raise SimulatedCrash(f"outage after {attribute}")
        return result

    return patch.object(target, attribute, call_then_raise)
