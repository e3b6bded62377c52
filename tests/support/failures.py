"""Fault injection for simulating a job crash between writes."""

from __future__ import annotations

import threading
from contextlib import contextmanager

import pytest

from skyledger.lake.versions import VersionLog


class SimulatedCrash(Exception):
    pass


@contextmanager
def power_cut_after(writes: int):
    """Allow the first `writes` table commits, then fail all later ones with `SimulatedCrash`."""
    remaining_writes = threading.Semaphore(writes)
    original_publish = VersionLog.publish

    def failing_publish(self, version):
        if not remaining_writes.acquire(blocking=False):
            raise SimulatedCrash
        original_publish(self, version)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(VersionLog, "publish", failing_publish)
        yield
