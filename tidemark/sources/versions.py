"""Transaction log that records which folders make up each version of a table."""

import json
import time
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping
from datetime import UTC, datetime, timedelta
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

from tidemark.functions.periods import to_utc
from tidemark.sources.folders import Folder

WRITE = "write"
ALL_IDS = -(2**63)
# How long a long-running writer retains the folders it has replaced, so slow readers can finish.
GRACE_PERIOD = timedelta(hours=24)

Clock = Callable[[], datetime]

# Paths of the write folders created and committed by this process. Cleanup deletes only these.
_committed_here: set[str] = set()


class CleanupResult(NamedTuple):
    """Counts of deleted data files and bytes, plus the obsolete folders ``left`` in place."""

    files: int
    bytes: int
    left: list[str]


class VersionLog:
    """The log at ``path``, opened at its latest version, on any file system Spark supports.

    ``number`` is 0 before the first commit. ``folders`` are relative to ``path``, oldest first.
    A version's timestamp is its file's modification time, unless the writer was given a ``clock``.
    """

    def __init__(
        self, spark: SparkSession, path: str, clock: Clock | None = None
    ) -> None:
        self._root = Folder(spark, path)
        self._clock = clock
        self._own_writes_last_used: dict[str, float] = {}

        self.number = self._find_newest()
        manifest = self._state(self.number)
        self.folders: list[str] = manifest.get("folders", [])
        self.notes: dict[str, Any] = manifest.get("notes", {})

    def new_write(self) -> str:
        """Allocate a unique write folder name. Raise if a new table would hide plain Parquet."""
        if not self.number and any(
            name.endswith(".parquet") for name in self._root.names()
        ):
            raise ValueError(
                f"{self._root.path} holds plain Parquet, which a new table would hide"
            )
        name = f"{WRITE}={uuid4().hex}"
        self._own_writes_last_used[name] = time.monotonic()
        return name

    def stored_writes(self) -> set[str]:
        """Return all write folders in storage, whether active, replaced or uncommitted."""
        return {name for name in self._root.names() if name.startswith(f"{WRITE}=")}

    def partitions_of(self, write_dir: str) -> list[str]:
        """List the partition folders that Spark created under ``write_dir``."""
        return [
            f"{write_dir}/{name}" for name in self._root.names(write_dir) if "=" in name
        ]

    def commit(
        self,
        added: Collection[str],
        removed: Collection[str],
        notes: Mapping[str, Any],
        new_from: int | None = None,
    ) -> None:
        """Commit the next version, failing if a concurrent writer has already committed it.

        ``new_from`` tells incremental readers that added rows with this id or higher are new.
        """
        removed = set(removed)
        manifest = {
            "folders": [
                name for name in (*self.folders, *added) if name not in removed
            ],
            "notes": {**self.notes, **notes},
            "new_from": {} if new_from is None else dict.fromkeys(added, new_from),
            "time": to_utc(self._clock()).timestamp() if self._clock else None,
        }
        self._root.publish(_version_file_path(self.number + 1), json.dumps(manifest))
        owned_folders = _get_write_folders(added) & self._own_writes_last_used.keys()
        _committed_here.update(map(self._root.path_of, owned_folders))
        self._remove_own_replaced_writes(
            in_use=_get_write_folders([*self.folders, *added])
        )
        self.number += 1
        self.folders, self.notes = manifest["folders"], manifest["notes"]

    def additions(self, version_numbers: Collection[int]) -> dict[str, int]:
        """Map each folder in which the given versions added rows to its minimum new id.

        Consecutive versions starting at 1 are treated as a full snapshot of the last of them, so a
        new incremental reader does not depend on folders that were replaced long ago.
        """
        sorted_versions = sorted(version_numbers)
        prefix_length = sum(
            number == position
            for position, number in enumerate(sorted_versions, start=1)
        )
        min_id_by_folder = dict.fromkeys(
            self._state(prefix_length).get("folders", []), ALL_IDS
        )
        for number in sorted_versions[prefix_length:]:
            min_id_by_folder |= self._state(number).get("new_from", {})
        return min_id_by_folder

    def obsolete_folders(self, unused_for: timedelta = timedelta(0)) -> list[str]:
        """List paths of replaced or uncommitted folders unreferenced for at least ``unused_for``.

        They are safe to delete if that exceeds every read, write and incremental reader's lag.
        """
        owned_folders, other_folders = self._obsolete(datetime.now(UTC) - unused_for)
        return sorted(map(self._root.path_of, owned_folders + other_folders))

    def clean_up(self, unused_for: timedelta, now: datetime) -> CleanupResult:
        """Delete the obsolete folders that this process wrote and committed."""
        owned_folders, other_folders = self._obsolete(to_utc(now) - unused_for)
        deleted_sizes = []
        for name in owned_folders:
            deleted_sizes += self._root.parquet_sizes(name)
            if not self._delete(name):
                raise OSError(f"{self._root.path_of(name)} could not be deleted")
        return CleanupResult(
            len(deleted_sizes),
            sum(deleted_sizes),
            list(map(self._root.path_of, other_folders)),
        )

    def _obsolete(self, unused_since: datetime) -> tuple[list[str], list[str]]:
        """Return folders unreferenced since the cutoff as (committed by this process, others)."""
        # Copy before looking up the latest version so that a concurrent commit is not missed.
        committed_paths = set(_committed_here)
        cutoff = unused_since.timestamp()
        referenced = set()
        for number in range(self._find_newest(), 0, -1):
            manifest = self._state(number)
            referenced.update(manifest["folders"])
            if (
                manifest.get("time") or self._root.modified(_version_file_path(number))
            ) <= cutoff:
                break
        partitions = {
            folder
            for write_dir in _get_write_folders(referenced)
            for folder in self.partitions_of(write_dir)
        }
        owned_folders, other_folders = [], []
        for name in sorted(
            (self.stored_writes() - _get_write_folders(referenced))
            | (partitions - referenced)
        ):
            if self._root.path_of(name.partition("/")[0]) in committed_paths:
                owned_folders.append(name)
            elif self._root.modified(name) <= cutoff:
                other_folders.append(name)
        return owned_folders, other_folders

    def _state(self, number: int) -> dict[str, Any]:
        return json.loads(self._root.read(_version_file_path(number))) if number else {}

    def _remove_own_replaced_writes(self, in_use: Collection[str]) -> None:
        """Delete write folders unused beyond the grace period, if this instance allocated them."""
        now = time.monotonic()
        for write_dir, last_used in list(self._own_writes_last_used.items()):
            if write_dir in in_use:
                self._own_writes_last_used[write_dir] = now
            elif now - last_used > GRACE_PERIOD.total_seconds():
                self._delete(write_dir)
                del self._own_writes_last_used[write_dir]

    def _find_newest(self) -> int:
        """Find the latest version by exponential search; versions are consecutive from 1."""

        def is_missing(number: int) -> bool:
            return not self._root.exists(_version_file_path(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _delete(self, name: str) -> bool:
        if deleted := self._root.delete(name):
            _committed_here.discard(self._root.path_of(name))
        return deleted


def _get_write_folders(folders: Collection[str]) -> set[str]:
    return {folder.partition("/")[0] for folder in folders}


def _version_file_path(number: int) -> str:
    return f"_versions/{number}.json"
