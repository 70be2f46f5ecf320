"""Change detection for arrival partitions: directories like ``arrived=2025-04-08`` holding the files landed that day.

The writer *seals* a partition by adding a ``_SUCCESS`` marker, as Spark and Hadoop do after every write.
Only sealed partitions can be skipped without listing their files.
"""

import time

from tallywatt.sources.files import FileSystemClient

ARRIVAL_PREFIX = "arrived="
SUCCESS_MARKER = "_SUCCESS"

# These file systems update a directory's mtime when a file is added or replaced. On object stores it is meaningless.
_SCHEMES_WITH_DIR_MTIME = ("file", "hdfs", "viewfs", "webhdfs")

# An mtime more recent than this is unreliable, because another write might leave it unchanged.
_MTIME_RESOLUTION_MS = 2000


class ArrivalPartitions(FileSystemClient):
    """The arrival partitions of one landed table."""

    def names(self) -> list[str]:
        """Return all partition names without listing their contents."""
        statuses = self._system.globStatus(self._path(f"{ARRIVAL_PREFIX}*")) or []
        return [status.getPath().getName() for status in statuses]

    def stamp(self, partition: str) -> str | None:
        """Return an mtime fingerprint of a partition, or ``None`` if it is unsealed or was modified too recently."""
        watched_paths = [f"{partition}/{SUCCESS_MARKER}"]
        if not self.exists(watched_paths[0]):
            return None
        if self._system.getUri().getScheme() in _SCHEMES_WITH_DIR_MTIME:
            watched_paths.append(partition)
        mtimes = [
            self._system.getFileStatus(self._path(path)).getModificationTime()
            for path in watched_paths
        ]
        return (
            " ".join(map(str, mtimes))
            if max(mtimes) + _MTIME_RESOLUTION_MS < time.time() * 1000
            else None
        )
