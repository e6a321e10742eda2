"""File-based leases that prevent concurrent writes to a table.

A writer creates its own lease file and then checks for those of other writers, so if two start at
the same time, at least one backs off. A heartbeat thread renews the file while the lease is held.
A stale file left by a killed job expires after :data:`LEASE_S` seconds.
"""

import random
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

from barovane import filesystem

LEASE_S = 60
PATIENCE_S = 2 * LEASE_S

_held_leases: ContextVar[frozenset] = ContextVar("held", default=frozenset())


class TableBusyError(RuntimeError):
    """Timed out waiting for another job to release its lease on the table."""


@contextmanager
def sole_writer(spark: SparkSession, folder: str, scope: str = "") -> Iterator[None]:
    """Hold a reentrant write lease on one ``scope`` of a table, or by default the whole table."""
    if (folder, scope) in _held_leases.get():
        yield
        return
    lease_file = _acquire(spark, folder, scope)
    token = _held_leases.set(_held_leases.get() | {(folder, scope)})
    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(LEASE_S / 4):
            filesystem.write_text(spark, lease_file, "")

    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
        _held_leases.reset(token)
        _release(spark, lease_file)


def _acquire(spark: SparkSession, folder: str, scope: str) -> str:
    lease_name = f"{uuid.uuid4().hex}.{scope}"
    deadline = time.monotonic() + PATIENCE_S
    while True:
        filesystem.write_text(spark, f"{folder}/{lease_name}", "")
        # Measure lease age by the file system's clock, so clock skew between writers is harmless.
        mtimes = filesystem.get_modification_times(spark, folder)
        now = mtimes.pop(lease_name)
        active_scopes = {
            name.partition(".")[2]
            for name, mtime in mtimes.items()
            if now - mtime < LEASE_S
        }
        if not (active_scopes & {scope, ""} if scope else active_scopes):
            return f"{folder}/{lease_name}"
        _release(spark, f"{folder}/{lease_name}")
        if time.monotonic() >= deadline:
            raise TableBusyError(f"another job is writing; see {folder}")
        time.sleep(random.uniform(0.2, 1.0))


def _release(spark: SparkSession, own_file: str) -> None:
    fs, hadoop_path = filesystem.get_fs_and_path(spark, own_file)
    fs.delete(hadoop_path, False)
