"""Versioned storage with atomic commits, so an interrupted write leaves a readable version."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from revisit import settings
from revisit.sources.files import OwnedFolder, HadoopPath
from revisit.sources.local import create_local_df
from revisit.sources.schemas import Schema, select_schema_columns, to_ddl

_VERSION_NAME_PATTERN = re.compile(r"v\d{10}")

# Marker file for a delta version, which only adds rows to earlier versions.
_CHANGES = "_CHANGES"


class VersionedFolder:
    """Numbered version directories; the latest committed one is current. Single writer only.

    Nothing is renamed or rewritten, so this is also safe on object stores.
    """

    def __init__(self, folder: HadoopPath) -> None:
        self._folder = folder

    def current(self) -> HadoopPath | None:
        return next(
            (version for version in self.newest_first() if version.is_finished()), None
        )

    def newest_first(self) -> list[HadoopPath]:
        """List all versions, newest first, including uncommitted ones."""
        return [self._folder / name for name in reversed(self._names())]

    @contextmanager
    def new(self) -> Iterator[OwnedFolder]:
        """Yield a new version directory and commit it only if the block succeeds."""
        latest_number = max((int(name[1:]) for name in self._names()), default=0)
        version = self._folder.new_folder(f"v{latest_number + 1:010d}")
        yield version
        version.mark_finished()

    def _names(self) -> list[str]:
        return [
            name
            for name in self._folder.names()
            if _VERSION_NAME_PATTERN.fullmatch(name)
        ]


class SnapshotTable:
    """A versioned Parquet table that can be safely overwritten by a query that reads from it."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema) -> None:
        self._spark = spark
        self._schema = schema
        self._versions = VersionedFolder(HadoopPath(spark, path))
        self._written: dict[str, OwnedFolder] = {}

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first write."""
        paths = [version.uri for version in self._in_use()]
        if not paths:
            return create_local_df(self._spark, [], self._schema)
        return self._spark.read.schema(to_ddl(self._schema)).parquet(*paths)

    def replace(self, rows: DataFrame) -> None:
        """Write ``rows`` as the new snapshot.

        The previous snapshot is retained for in-flight readers. Older versions are deleted only if
        this instance wrote them; use ``expired`` to list those left by earlier runs.
        """
        self._write(rows)
        for version in self.expired(kept_snapshots=2):
            if version.uri in self._written:
                self._written.pop(version.uri).remove()

    def expired(self, kept_snapshots: int) -> list[HadoopPath]:
        """Return the versions older than the latest ``kept_snapshots`` full snapshots."""
        versions = self._versions.newest_first()
        snapshot_indices = (
            i for i, version in enumerate(versions) if _is_snapshot(version)
        )
        return versions[
            next(islice(snapshot_indices, kept_snapshots - 1, None), len(versions))
            + 1 :
        ]

    def _in_use(self) -> list[HadoopPath]:
        """Return the latest full snapshot and any deltas committed since, newest first."""
        versions = []
        for version in filter(HadoopPath.is_finished, self._versions.newest_first()):
            versions.append(version)
            if _is_snapshot(version):
                break
        return versions

    def _write(self, rows: DataFrame, *markers: str) -> None:
        with self._versions.new() as version:
            select_schema_columns(rows, self._schema).write.mode("append").parquet(
                version.uri
            )
            for marker in markers:
                (version / marker).write_text("")
        self._written[version.uri] = version


class MergeOnReadTable(SnapshotTable):
    """A base snapshot and subsequent deltas, combined by ``merge_fn`` at read time.

    ``merge_fn`` must be commutative, associative and idempotent, like ``max``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        super().__init__(spark, path, schema)
        self._merge = merge_fn

    def read(self) -> DataFrame:
        return select_schema_columns(self._merge(super().read()), self._schema)

    def add(self, rows: DataFrame) -> None:
        """Reduce ``rows`` and write them as a delta, compacting when too many deltas accumulate."""
        self._write(self._merge(rows), _CHANGES)
        if len(self._in_use()) > settings.limit(self._spark, settings.COMPACT_AFTER):
            self.replace(self.read())


def _is_snapshot(version: HadoopPath) -> bool:
    return version.is_finished() and not (version / _CHANGES).exists()
