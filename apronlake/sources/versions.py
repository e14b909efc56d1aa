"""Versioned Parquet tables that stay readable during overwrites.

Spark deletes a Parquet folder or table before overwriting it. That is unsafe for a mart that a
dashboard is reading, and for a table that is rewritten from its own rows.
"""

import json
import time
import uuid
from collections.abc import Collection, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from apronlake.sources.catalog import ExternalTable
from apronlake.sources.files import Location
from apronlake.sources.periods import Period, parse_partition_folder
from apronlake.sources.tables import Table

# How long a superseded table version remains available to readers.
DEFAULT_RETENTION = timedelta(hours=1)

POINTER_FOLDER = "_current"

# Maps each partition folder to its version folder. Unpartitioned tables use the single key "".
PartitionVersions = dict[str, str]


class VersionedTable(Table):
    """A Parquet table versioned through pointer files. Supports only one writer at a time.

    Each write goes to a new ``version=`` folder and is committed by a numbered pointer file under
    ``_current`` that maps each partition to its version. Commits are therefore atomic for readers,
    and a job that fails mid-write loses no data. If ``catalog_name`` is set, the current folders
    are registered under that name for SQL clients.

    A writer deletes the folders it wrote once they have been unreferenced for ``retention``; None
    disables this cleanup. For folders left by earlier processes, see ``find_expired_paths``.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        period_column: str | None = None,
        retention: timedelta | None = DEFAULT_RETENTION,
        catalog_name: str | None = None,
        cluster_by: Sequence[str] = (),
    ):
        super().__init__(spark, location, schema, period_column, cluster_by)
        self.retention = retention
        self._root = Location(spark, location)
        self._entry = catalog_name and ExternalTable(
            spark, catalog_name, schema, period_column
        )
        self._own_last_used: dict[str, float] = {}
        self._own_in_use: set[str] = set()

    def read(self) -> DataFrame:
        _, versions = self._current()
        return self._read_folders(_data_folders(versions))

    def read_periods(self, periods: Collection[Period]) -> DataFrame:
        _, versions = self._current()
        partitions = self._period_folders(periods) & versions.keys()
        return self._read_folders(
            _data_folders({name: versions[name] for name in partitions})
        )

    def periods(self) -> list[Period]:
        """Return the periods that contain data."""
        _, versions = self._current()
        return [parse_partition_folder(partition) for partition in sorted(versions)]

    def publish(self) -> None:
        """Register a partitioned table in the catalog now instead of at its next commit."""
        _, versions = self._current()
        self._entry.follow(self._root.uri(), versions, versions)

    def replace(self, df: DataFrame) -> None:
        commit_id, old_versions = self._current()
        self._switch(commit_id + 1, old_versions, self._write_version(df))

    def replace_periods(self, df: DataFrame, emptying: Collection[Period] = ()) -> None:
        """Overwrite the partitions present in ``df`` and drop any others listed in ``emptying``."""
        commit_id, old_versions = self._current()
        retained_versions = {
            name: old_versions[name]
            for name in old_versions.keys() - self._period_folders(emptying)
        }
        self._switch(
            commit_id + 1, old_versions, retained_versions | self._write_version(df)
        )

    def _current(self) -> tuple[int, PartitionVersions]:
        """Return the latest commit ID and its partition-to-version mapping."""
        pointer = (self._root / POINTER_FOLDER).last_name("*.json")
        if pointer is None:
            return 0, {}
        versions = json.loads((self._root / POINTER_FOLDER / pointer).read_text())
        return int(pointer.removesuffix(".json")), versions

    def _write_version(self, df: DataFrame) -> PartitionVersions:
        version = f"version=v{uuid.uuid4().hex}"
        version_dir = self._root / version
        self._writer(df).parquet(version_dir.path)
        partitions = (
            version_dir.names(f"{self.period_column}=*") if self.period_column else [""]
        )
        new_versions = dict.fromkeys(partitions, version)
        self._own_in_use |= {version, *_data_folders(new_versions)}
        return new_versions

    def _switch(
        self,
        commit_id: int,
        old_versions: PartitionVersions,
        new_versions: PartitionVersions,
    ) -> None:
        pointer = f"{POINTER_FOLDER}/{commit_id:012d}.json"
        staging_file = self._root / f"{POINTER_FOLDER}/{uuid.uuid4().hex}.draft"
        staging_file.create_text(json.dumps(new_versions, indent=0, sort_keys=True))
        staging_file.move_to(self._root / pointer)
        self._own_in_use.add(pointer)
        if self._entry:
            self._entry.follow(self._root.uri(), old_versions, new_versions)
        self._expire_own(
            in_use={pointer, *new_versions.values(), *_data_folders(new_versions)}
        )

    def _expire_own(self, in_use: set[str]) -> None:
        if self.retention is None:
            return
        now = time.monotonic()
        self._own_last_used |= dict.fromkeys(self._own_in_use - in_use, now)
        self._own_in_use &= in_use
        for name, last_used in list(self._own_last_used.items()):
            if now - last_used >= self.retention.total_seconds():
                (self._root / name).remove()
                del self._own_last_used[name]


def find_expired_paths(
    table_dir: Location, retention: timedelta = DEFAULT_RETENTION
) -> list[str]:
    """Return the paths in a versioned table that are safe to delete, even while its writer runs.

    A path is expired if it is older than the pointer that was current ``retention`` ago and is not
    referenced by that pointer. This function does not delete anything.
    """
    pointer_dir = table_dir / POINTER_FOLDER
    cutoff = time.time() - retention.total_seconds()
    old_pointers = [
        name
        for name in pointer_dir.names("*.json")
        if (pointer_dir / name).modified() < cutoff
    ]
    if not old_pointers:
        return []
    *expired, retained_pointer = (pointer_dir / name for name in old_pointers)
    retained_versions = json.loads(retained_pointer.read_text())
    committed_at = retained_pointer.modified()
    for version in table_dir.names("version=*"):
        version_dir = table_dir / version
        if version in retained_versions.values():
            superseded = (
                name
                for name in version_dir.names("*=*")
                if retained_versions.get(name) != version
            )
            expired += [version_dir / partition for partition in superseded]
        elif version_dir.modified() < committed_at:
            expired.append(version_dir)
    return [location.path for location in expired]


def _data_folders(versions: PartitionVersions) -> list[str]:
    return [f"{version}/{partition}" for partition, version in versions.items()]
