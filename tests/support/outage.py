"""Fault injection for simulating mid-job failures."""

from contextlib import contextmanager
from itertools import count

import pytest

from landgauge.sources.store import StoredTable


@contextmanager
def outage_before_writing(table_name, after=0):
    """Allow ``after`` appends to the named table, then fail the job in the ``with`` block just before the next one."""
    original_append = StoredTable.append
    write_counter = count()

    def append_or_fail(table, *args):
        if table.path.endswith(f"/{table_name}") and next(write_counter) >= after:
            raise OSError("staged outage")
        return original_append(table, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="staged outage"
    ):
        patch.setattr(StoredTable, "append", append_or_fail)
        yield
