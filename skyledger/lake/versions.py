"""Versioned manifest files that list the data directories of a table.

Overwriting Parquet in place deletes the old files before the new ones are complete, so a failure mid-write loses
data. Instead, data is always written to new directories and committed by renaming the next manifest into place.
Writes are therefore atomic for readers.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection, Iterable
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote

from skyledger.files import HadoopFileSystem

# A partition is identified by one value per partition field. A location is a (write ID, partition values) pair;
# the write ID is None for attached data.
PartitionValues = tuple[str | None, ...]
PartitionLocation = tuple[str | None, PartitionValues]

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def parse_partition_path(folder: str) -> PartitionLocation:
    """Parse the write ID and partition values from a directory path, decoding them as Spark does."""
    write_id, *values = (
        unquote(segment.partition("=")[2]) for segment in folder.split("/")
    )
    return write_id, tuple(
        None if value == _NULL_PARTITION_VALUE else value for value in values
    )


def partition_of(folder: str) -> PartitionValues:
    """Return the partition values of a directory path."""
    return parse_partition_path(folder)[1]


@dataclass(frozen=True)
class PartitionFilter:
    """Matches partitions whose values at the field indices `levels` equal one of the tuples in `labels`."""

    levels: tuple[int, ...]
    labels: frozenset[PartitionValues]

    @classmethod
    def around(
        cls, partitions: Iterable[PartitionValues], levels: tuple[int, ...]
    ) -> PartitionFilter:
        """Build a filter for all partitions that match any of `partitions` at the field indices `levels`."""
        return cls(
            levels,
            frozenset(
                tuple(partition[level] for level in levels) for partition in partitions
            ),
        )

    def __contains__(self, partition: PartitionValues) -> bool:
        return tuple(partition[level] for level in self.levels) in self.labels


ALL_PARTITIONS = PartitionFilter((), frozenset([()]))


@dataclass(frozen=True)
class TableVersion:
    """The manifest for one version of a table. `folders` are relative to the table path.

    `attached` points to external Parquet data that is read in place, except for partitions that have since been
    `rewritten` into the table's own directories. `city_groups` is the number of city buckets.
    """

    number: int = 0
    folders: list[str] = field(default_factory=list)
    attached: str | None = None
    rewritten: list[PartitionValues] = field(default_factory=list)
    city_groups: int = 1

    @property
    def has_data(self) -> bool:
        """Whether this version references any data directories or attached data."""
        return bool(self.folders or self.attached)

    def without(self, locations: Collection[PartitionLocation]) -> TableVersion:
        """Return a copy of this version that excludes the data at `locations`."""
        detached = {
            values
            for write_id, values in locations
            if self.attached and write_id is None
        }
        return replace(
            self,
            folders=[
                folder
                for folder in self.folders
                if parse_partition_path(folder) not in locations
            ],
            rewritten=[*self.rewritten, *detached.difference(self.rewritten)],
        )

    def without_partitions(
        self, partitions: Collection[PartitionValues]
    ) -> TableVersion:
        """Return a copy of this version that excludes all data in `partitions`."""
        locations = {
            parse_partition_path(folder)
            for folder in self.folders
            if partition_of(folder) in partitions
        }
        return self.without(locations | {(None, values) for values in partitions})

    def plus(self, folders: list[str]) -> TableVersion:
        """Return a copy of this version with `folders` appended."""
        return replace(self, folders=self.folders + folders)

    def fragmented(self) -> set[PartitionValues]:
        """Return the partitions that span multiple directories."""
        return {
            values
            for values, count in Counter(map(partition_of, self.folders)).items()
            if count > 1
        }


class VersionLog:
    """Reads and commits the version manifests of the table at `table_path`."""

    def __init__(self, fs: HadoopFileSystem, table_path: str):
        self._files = fs
        self._folder = f"{table_path}/_versions"

    def has(self, version_number: int) -> bool:
        """Return whether the given version has been committed."""
        return self._files.exists(self._path(version_number))

    def load(self, version_number: int) -> TableVersion:
        """Load a committed version from its manifest."""
        manifest = json.loads(self._files.read_text(self._path(version_number)))
        return TableVersion(
            **manifest | {"rewritten": list(map(tuple, manifest["rewritten"]))}
        )

    def newest(self) -> TableVersion:
        """Return the latest version, or an empty version 0 if the table has never been written.

        Version numbers are contiguous, so an exponential search needs only a few existence checks. Streaming writes
        create too many manifests to list on every call.
        """
        upper_bound = 1
        while self.has(upper_bound):
            upper_bound *= 2
        latest = bisect_left(
            range(1, upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda n: not self.has(n),
        )
        return self.load(latest) if latest else TableVersion()

    def publish(self, version: TableVersion) -> None:
        """Commit `version` under the next version number. Raise `FileExistsError` if another writer committed first."""
        next_version = replace(version, number=version.number + 1)
        temp_path = f"{self._folder}/{uuid.uuid4().hex}.draft"
        self._files.create_text(temp_path, json.dumps(asdict(next_version), indent=1))
        self._files.rename(temp_path, self._path(next_version.number))

    def _path(self, version_number: int) -> str:
        return f"{self._folder}/{version_number:010d}.json"
