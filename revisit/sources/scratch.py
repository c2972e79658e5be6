"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

Rows that are read several times are written here rather than cached: the copy survives the loss
of executors, later passes read only the columns they need, and its size is known.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from revisit.sources.files import OwnedFolder, HadoopPath
from revisit.sources.memory import release_jvm_memory

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scratch_folder: ContextVar[OwnedFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def new_folder(spark: SparkSession) -> OwnedFolder:
    """Create a directory that is deleted on ``scope`` exit, or on application exit if unscoped."""
    parent = _scratch_folder.get()
    folder = (parent or _shared_root(spark)).new_folder(_unique_name())
    if parent is None:
        folder.remove_at_exit()
    return folder


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's staged data on exit. DataFrames backed by it must not be used after."""
    folder = _shared_root(spark).new_folder(_unique_name())
    token = _scratch_folder.set(folder)
    try:
        yield
    finally:
        _scratch_folder.reset(token)
        folder.remove()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet and return a DataFrame backed by the staged files."""
    return _store(rows, new_folder(rows.sparkSession), {})


def stage_and_measure(rows: DataFrame) -> tuple[DataFrame, int]:
    """Stage ``rows`` and also return its size in bytes, uncompressed to avoid underestimating."""
    folder = new_folder(rows.sparkSession)
    staged_df = _store(
        rows, folder, {"compression": "none", "parquet.enable.dictionary": "false"}
    )
    return staged_df, folder.size()


def _store(rows: DataFrame, folder: OwnedFolder, options: dict[str, str]) -> DataFrame:
    rows.write.mode("append").options(**options).parquet(folder.uri)
    release_jvm_memory(rows.sparkSession)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.uri)


def _unique_name() -> str:
    return f"revisit-{uuid.uuid4().hex}"


def _shared_root(spark: SparkSession) -> HadoopPath:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="revisit-"))
        root = sc.getCheckpointDir()
    return HadoopPath(spark, root)
