"""Fault injection helpers that crash a job just before or after it commits a table version."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from tallymill.sources.folders import Folder

CRASH_MESSAGE = "crash staged by the test"


def crash_before_commit(table=""):
    """Inject and expect a crash after a table version is written but before it is committed."""
    return _simulate_crash(table, commits=False)


def crash_after_commit(table=""):
    """Inject and expect a crash immediately after a table version is committed."""
    return _simulate_crash(table, commits=True)


@contextmanager
def _simulate_crash(table, commits):
    original_add_marker = Folder.add_marker

    def add_marker_or_crash(folder, name, content):
        is_target = folder.path.endswith(f"{table}/_commits")
        if commits or not is_target:
            original_add_marker(folder, name, content)
        if is_target:
            raise RuntimeError(CRASH_MESSAGE)

    with patch.object(Folder, "add_marker", add_marker_or_crash):
        with pytest.raises(Exception, match=CRASH_MESSAGE):
            yield
