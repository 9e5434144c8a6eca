"""Fault injection helpers that simulate a crash immediately before or after a job commits a release."""

from contextlib import AbstractContextManager
from itertools import count
from unittest.mock import patch

from fundmix.storage.filesystem import Folder


class Stop(Exception):
    """Raised to simulate the job being killed."""


def _crash_at_release(release: int, committed: bool) -> AbstractContextManager:
    commit = Folder.create_text
    call_counter = count(1)

    def commit_or_crash(*args):
        should_crash = next(call_counter) == release
        if committed or not should_crash:
            commit(*args)
        if should_crash:
            raise Stop

    return patch.object(Folder, "create_text", commit_or_crash)


def crash_before_release(release: int = 1) -> AbstractContextManager:
    """Simulate a crash after the n-th release's data is written, but before its release file is created."""
    return _crash_at_release(release, committed=False)


def crash_after_release(release: int = 1) -> AbstractContextManager:
    """Simulate a crash as soon as the n-th release is visible, before the job records the commit."""
    return _crash_at_release(release, committed=True)
