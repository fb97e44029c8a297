"""Fault injection for failing a job between writes."""

from contextlib import contextmanager
from unittest import mock

import pytest

from pagetide.sources.tables import ParquetTable

INJECTED_FAILURE_MESSAGE = "stopped on purpose"


@contextmanager
def stopping_at_write(folder_name: str, mode: str = "append"):
    """Inject a failure just before a write to the named table and assert that the block raises."""
    original_write = ParquetTable._write

    def failing_write(table, df, write_mode):
        if (table.folder.name, write_mode) == (folder_name, mode):
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        original_write(table, df, write_mode)

    with (
        mock.patch.object(ParquetTable, "_write", failing_write),
        pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE),
    ):
        yield
