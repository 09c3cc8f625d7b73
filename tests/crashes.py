"""Fault injection helpers for simulating job crashes."""

from contextlib import AbstractContextManager
from itertools import count
from unittest import mock

from wellatlas import storage


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def crash_at_commit(commit_number: int, after: bool = False) -> AbstractContextManager:
    """Crash just before, or just ``after``, the ``commit_number``-th commit to any Parquet store."""
    original_commit = storage.publish_text
    commit_counter = count(1)

    def commit_or_crash(*args: object) -> None:
        should_crash = next(commit_counter) == commit_number
        if after or not should_crash:
            original_commit(*args)
        if should_crash:
            raise SimulatedCrash

    return mock.patch.object(storage, "publish_text", commit_or_crash)
