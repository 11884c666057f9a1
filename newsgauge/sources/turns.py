"""A lease-based lock that serializes writes to a directory, even across applications.

Each job creates its own lease file and then checks for others. If two jobs race, at least one sees
the other and backs off. This needs no atomic rename, so it also works on object stores. A lease
expires when it is no longer renewed, for example after a crash. A job that stalls past its lease
detects the expiry and fails, since the data it has read may be stale.
"""

import logging
import random
import threading
import time
import uuid

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

from newsgauge.sources.files import resolve_hadoop_path

log = logging.getLogger(__name__)

LEASE_SECONDS = 120
PATIENCE_SECONDS = 6 * 3600


class LockTimeoutError(RuntimeError):
    """Timed out waiting for another job to release the write lock."""


class LockLostError(RuntimeError):
    """This job's lease expired, so another job may have modified the table."""


class WriteLock:
    """A context manager for an exclusive write lock. Reentrant within the same thread."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._threads = threading.RLock()
        self._depth = 0

    def __enter__(self) -> None:
        self._threads.acquire()
        try:
            if not self._depth:
                self._claim = self._wait_for_turn()
        except BaseException:
            self._threads.release()
            raise
        self._depth += 1

    def __exit__(self, exc_type, *exc_details) -> None:
        self._depth -= 1
        try:
            if not self._depth:
                self._claim.withdraw()
            if exc_type is None:
                self.confirm()
        finally:
            self._threads.release()

    def confirm(self) -> None:
        """Raise ``LockLostError`` unless the lock has been held continuously. Call inside the context."""
        if self._claim.has_lapsed():
            raise LockLostError(
                f"The claim in {self.folder} ran out; run the job again."
            )

    def _wait_for_turn(self) -> "_Claim":
        start_time = time.monotonic()
        while True:
            lease = _Claim(self.spark, self.folder)
            acquired = False
            try:
                if acquired := lease.is_alone():
                    return lease
            finally:
                if not acquired:
                    lease.withdraw()
            elapsed = time.monotonic() - start_time
            if elapsed > PATIENCE_SECONDS:
                raise LockTimeoutError(f"Another job is writing; see {self.folder}")
            time.sleep(random.uniform(0.05, min(0.2 + elapsed / 20, 10)))


class _Claim:
    """This job's lease file, renewed by a background thread until it is released."""

    def __init__(self, spark: SparkSession, folder: str):
        self._name = uuid.uuid4().hex
        self._file_system, self._file = resolve_hadoop_path(
            spark, f"{folder}/{self._name}"
        )
        self._held_until = time.time() + LEASE_SECONDS
        self._touch()
        self._is_withdrawn = threading.Event()
        self._renewer = threading.Thread(target=self._keep_renewing, daemon=True)
        self._renewer.start()

    def is_alone(self) -> bool:
        """Return whether this is the only active lease, using file system times to tolerate clock skew."""
        statuses = self._file_system.listStatus(self._file.getParent())
        mtimes = {
            status.getPath().getName(): status.getModificationTime()
            for status in statuses
        }
        now_ms = mtimes.pop(self._name)
        return all(
            now_ms - mtime_ms > 1000 * LEASE_SECONDS for mtime_ms in mtimes.values()
        )

    def has_lapsed(self) -> bool:
        """Return whether the lease has expired. Expiry is permanent.

        Uses the wall clock so that time during which the machine was suspended also counts.
        """
        return time.time() > self._held_until

    def withdraw(self) -> None:
        self._is_withdrawn.set()
        self._renewer.join()
        self._file_system.delete(self._file, False)

    def _keep_renewing(self) -> None:
        while not self._is_withdrawn.wait(LEASE_SECONDS / 4) and not self.has_lapsed():
            start_time = time.time()
            try:
                self._touch()
            except Py4JError as error:
                log.warning("Could not renew the claim %s: %s", self._name, error)
                continue
            if not self.has_lapsed():
                self._held_until = start_time + LEASE_SECONDS

    def _touch(self) -> None:
        self._file_system.create(self._file, True).close()
