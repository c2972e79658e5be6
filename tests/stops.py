"""Helpers to inject a failure midway through a job and check which files it wrote."""

from itertools import count
from pathlib import Path
from unittest.mock import patch

from revisit.sources.files import HadoopPath


class Stop(RuntimeError):
    """Raised to simulate the application being killed."""


def fail_after_writes(folder: str | Path, after: int = 0):
    """Return a patch that lets ``after`` writes under ``folder`` commit, then raises ``Stop``."""
    mark_finished = HadoopPath.mark_finished
    write_counter = count()

    def mark_finished_or_fail(path: HadoopPath) -> None:
        if Path(path.uri).is_relative_to(folder) and next(write_counter) >= after:
            raise Stop
        mark_finished(path)

    return patch.object(HadoopPath, "mark_finished", mark_finished_or_fail)


def data_files(table_path: str, partition: str) -> set[Path]:
    """Return a partition's data files. Spark generates new file names on every write."""
    files = set(Path(table_path, partition).glob("part-*"))
    assert files
    return files
