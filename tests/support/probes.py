"""Fault injection for failing a job at a chosen table write."""

import json
import uuid
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest
from threadmill.sources.saved import AppendOnlyTable


@contextmanager
def fail_after_writes(table_name, after=0):
    """Simulate cluster loss: allow ``after`` writes to the table, fail any more, and assert that the block raises."""
    original_write = AppendOnlyTable._write
    attempts = []

    def failing_write(table, rows, kind):
        if table.path.endswith(f"/{table_name}"):
            attempts.append(table.path)
            if len(attempts) > after:
                raise RuntimeError("stopped on purpose")
        return original_write(table, rows, kind)

    with mock.patch.object(AppendOnlyTable, "_write", failing_write), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
