"""Small-file I/O and directory listings on any file system available to the Spark session.

Table data always goes through Spark's readers and writers. This module only handles metadata:
completion markers, model descriptions and directory sizes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession

# Written last to mark a directory as complete. Spark's readers ignore this file name.
FINISHED_MARKER = "_FINISHED"

# Number of small files handled concurrently; object store calls are mostly I/O wait.
METADATA_THREADS = 8


@dataclass(frozen=True)
class HadoopPath:
    """A file or directory addressed by a Hadoop URI (``hdfs://``, ``s3a://``, a plain path...)."""

    spark: SparkSession
    uri: str

    def __truediv__(self, child: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.uri.rstrip('/')}/{child}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def data_names(self) -> list[str]:
        """Return ``names``, excluding markers and temporary files that Spark's readers ignore."""
        return [name for name in self.names() if not name.startswith(("_", "."))]

    def size(self) -> int:
        """Return the total size of this path in bytes, including subdirectories."""
        return self._system.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._system.create(self._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def mark_finished(self) -> None:
        (self / FINISHED_MARKER).write_text("")

    def is_finished(self) -> bool:
        return (self / FINISHED_MARKER).exists()

    def new_folder(self, name: str) -> OwnedFolder:
        """Create a subdirectory. Raises ``FileExistsError`` if it already exists."""
        folder = OwnedFolder(self.spark, (self / name).uri)
        if folder.exists():
            raise FileExistsError(folder.uri)
        folder._system.mkdirs(folder._path)
        return folder

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class OwnedFolder(HadoopPath):
    """A directory created by this run with ``new_folder``. Only these can be deleted."""

    def copy_in(self, source: HadoopPath) -> None:
        """Copy a file or directory into this directory, keeping its name."""
        file_util = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil")
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        file_util.copy(
            source._system, source._path, self._system, self._path, False, hadoop_conf
        )

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)
