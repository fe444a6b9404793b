"""Exactly-once appends to a plain folder of files.

Spark's built-in file sink is also exactly-once, but relies on a metadata log that readers must
honour and that compaction would invalidate.
"""

from collections.abc import Callable

from pyspark.sql import SparkSession

from stationlake.sources.storage import Folder, OwnedFolder

_INCOMING_DIR = "_incoming"
_COMPLETE = "_COMPLETE"


class IdempotentAppender:
    """Appends files at most once per idempotency token, even after an interrupted attempt.

    Files are written to a hidden staging folder, marked complete, and then moved into place. The
    completion marker is retained, so a retry with the same token skips the write and only moves
    the remaining staged files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = Folder(spark, folder)
        self._incoming = Folder(spark, self._folder / _INCOMING_DIR)
        self._previous: OwnedFolder | None = None

    def append(self, token: str, write_fn: Callable[[str], None]) -> None:
        """Stage files with `write_fn` unless already done for `token`, then move them into place."""
        attempt = self._completed_attempt(token) or self._new_attempt(token, write_fn)
        staging_dir = f"{_INCOMING_DIR}/{attempt}"
        self._folder.adopt(staging_dir, self._folder.data_files(staging_dir))

    def _completed_attempt(self, token: str) -> str | None:
        attempts = (
            name for name in self._incoming.names() if name.startswith(f"{token}-")
        )
        completed = (
            name for name in attempts if self._incoming.exists(f"{name}/{_COMPLETE}")
        )
        return next(completed, None)

    def _new_attempt(self, token: str, write_fn: Callable[[str], None]) -> str:
        # A new token means the previous one was committed and will not be retried.
        if self._previous:
            self._previous.remove()
        self._previous = OwnedFolder(self._folder.spark, self._incoming.path, token)
        write_fn(self._previous.path)
        self._previous.write_text(_COMPLETE, "")
        return self._previous.name
