"""An exclusive write lease on a table, kept in storage so jobs need no other coordination.

The lease state is encoded in a marker's name: `<fence>-<holder>-<expiry>`. Acquiring, renewing and
releasing all rename the marker, so only one of two concurrent attempts succeeds. Each new holder
increments the fencing token (`fence`), and a writer that sees a higher token than its own has been
superseded. Object store renames are not atomic and may leave two markers, so a job also checks all
markers after writing its own.
"""

import logging
import random
import threading
import time
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from types import MappingProxyType
from typing import NamedTuple

from py4j.protocol import Py4JJavaError

from stationlake.sources.storage import Folder
from stationlake.table.catalog import Table

log = logging.getLogger(__name__)

# Session config keys for the lease duration and the acquisition timeout.
LEASE_SECONDS_CONF = "spark.stationlake.lease.seconds"
WAIT_SECONDS_CONF = "spark.stationlake.lease.waitSeconds"

_RELEASED_EXPIRY = 0
_MAX_BACKOFF_SECONDS = 5.0
_SPARK_STAGING_PREFIX = ".spark-staging-"

_active_leases: ContextVar[Mapping[str, "Lease"]] = ContextVar(
    "leases", default=MappingProxyType({})
)


class TableBusy(RuntimeError):
    """Another job holds the table's lease."""


class LeaseLost(RuntimeError):
    """The lease expired and another job took it over, along with any fully staged work."""


class LeaseMarker(NamedTuple):
    """A parsed lease marker. `expiry` is in epoch milliseconds, or 0 once the lease is released."""

    fence: int
    holder: str
    expiry: int

    @property
    def name(self) -> str:
        return f"{self.fence}-{self.holder}-{self.expiry}"

    @property
    def is_live(self) -> bool:
        return self.expiry > _expiry_millis(0)


class Lease:
    """An exclusive write lease on `table`, returned by `acquire`."""

    def __init__(
        self, table: Table, folder: Folder, marker: LeaseMarker, seconds: float
    ):
        self.table = table
        self.fence = marker.fence
        self._folder = folder
        self._marker = marker
        self._seconds = seconds
        self._lock = threading.Lock()

    def renew(self, seconds: float | None = None) -> None:
        """Set the lease to expire `seconds` from now, or raise `LeaseLost`.

        Writers call this before each step that modifies the table.
        """
        self._set_expiry(_expiry_millis(self._seconds if seconds is None else seconds))

    def release(self) -> None:
        """Release the lease immediately. This is a no-op if the lease was already lost."""
        with suppress(LeaseLost):
            self._set_expiry(_RELEASED_EXPIRY)

    @contextmanager
    def in_force(self) -> Iterator["Lease"]:
        """Use this lease for writes inside the block, renewing it from a heartbeat thread."""
        self.renew()
        stop_event = threading.Event()
        heartbeat = threading.Thread(
            target=self._keep_renewed, args=(stop_event,), daemon=True
        )
        context_token = _active_leases.set(
            {**_active_leases.get(), self.table.location: self}
        )
        heartbeat.start()
        try:
            yield self
        finally:
            _active_leases.reset(context_token)
            stop_event.set()
            heartbeat.join()

    def _keep_renewed(self, stop_event: threading.Event) -> None:
        while not stop_event.wait(self._seconds / 4):
            try:
                self.renew()
            except LeaseLost:
                return
            except (OSError, Py4JJavaError) as error:
                log.warning(
                    "Could not renew the lease of %s: %s", self.table.name, error
                )

    def _set_expiry(self, expiry: int) -> None:
        with self._lock:
            new_marker = self._marker._replace(expiry=expiry)
            if self._marker.expiry != _RELEASED_EXPIRY and _try_rename_marker(
                self._folder, self._marker, new_marker
            ):
                self._marker = new_marker
                if all(
                    marker.fence <= self.fence for marker in _list_markers(self._folder)
                ):
                    return
        raise LeaseLost(
            f"Lease {self.fence} of {self.table.name} is no longer in force"
        )


@contextmanager
def leased(table: Table) -> Iterator[Lease]:
    """Hold the table's lease for the duration of the block. Nested blocks reuse the outer lease."""
    if lease := _active_leases.get().get(table.location):
        lease.renew()
        yield lease
        return
    lease = acquire(table)
    try:
        with lease.in_force():
            yield lease
    finally:
        lease.release()


def acquire(table: Table) -> Lease:
    """Acquire the lease once it is released or expires, raising `TableBusy` on timeout.

    The lease duration defaults to two minutes and the timeout to ten. Clock skew between jobs must
    be well below the lease duration.
    """
    seconds = float(table.spark.conf.get(LEASE_SECONDS_CONF, "120"))
    deadline = time.monotonic() + float(table.spark.conf.get(WAIT_SECONDS_CONF, "600"))
    folder, backoff = table.state("lease"), 0.05
    while not (lease := _try_acquire(table, folder, seconds)):
        if time.monotonic() >= deadline:
            raise TableBusy(f"Another job is writing {table.name}")
        time.sleep(backoff * random.uniform(0.5, 1))
        backoff = min(2 * backoff, _MAX_BACKOFF_SECONDS)
    return lease


def is_leased(table: Table) -> bool:
    """Return whether any job currently holds the table's lease."""
    return any(marker.is_live for marker in _list_markers(table.state("lease")))


def _try_acquire(table: Table, folder: Folder, seconds: float) -> Lease | None:
    existing_markers = _list_markers(folder)
    if any(marker.is_live for marker in existing_markers):
        return None
    latest_marker = max(existing_markers, default=LeaseMarker(0, "", _RELEASED_EXPIRY))
    new_marker = LeaseMarker(
        latest_marker.fence + 1, uuid.uuid4().hex, _expiry_millis(seconds)
    )
    if not existing_markers:
        folder.create(new_marker.name)
    elif not _try_rename_marker(folder, latest_marker, new_marker):
        return None

    # List twice, since a single listing can miss a marker that is being renamed.
    other_markers = (_list_markers(folder) | _list_markers(folder)) - {new_marker}
    if any(other.is_live or other.fence > new_marker.fence for other in other_markers):
        _try_rename_marker(
            folder, new_marker, latest_marker._replace(holder=new_marker.holder)
        )
        return None
    if latest_marker.expiry != _RELEASED_EXPIRY:
        log.warning("Taking over %s from a writer whose lease has expired", table.name)
        _fence_stale_overwrites(table)
    return Lease(table, folder, new_marker, seconds)


def _fence_stale_overwrites(table: Table) -> None:
    """Force any in-flight overwrite by the previous lease holder to fail before it commits.

    Its staging directory is moved away and replaced with an empty file of the same name, so no task
    can recreate the directory.
    """
    table_dir = Folder(table.spark, table.location)
    for name in table_dir.names():
        if name.startswith(_SPARK_STAGING_PREFIX) and table_dir.is_folder(name):
            table_dir.hand_over([name], table.state("cut_off"))
            table_dir.write_text(name, "")


def _list_markers(folder: Folder) -> set[LeaseMarker]:
    parts = (name.split("-") for name in folder.names())
    return {
        LeaseMarker(int(fence), holder, int(expiry)) for fence, holder, expiry in parts
    }


def _try_rename_marker(
    folder: Folder, marker: LeaseMarker, new_marker: LeaseMarker
) -> bool:
    """Rename the marker, returning False if another job renamed it first."""
    if marker == new_marker:
        return folder.exists(marker.name)
    try:
        folder.move(marker.name, new_marker.name)
    except OSError:
        if folder.exists(marker.name):
            raise
        return False
    return True


def _expiry_millis(seconds: float) -> int:
    return round((time.time() + seconds) * 1000)
