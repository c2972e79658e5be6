"""Store token ids in raw binary shards, with constant-time document lookup by key.

Shards are range-partitioned by ``doc_id``; see ``token_shard`` for the file format. Each task
attempt writes under a unique name, and only shards listed in the manifest are read. Spark commits
the manifest last, so failed or retried tasks cannot corrupt a store or expose a partial write.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revisit.llm import texts
from revisit.llm.arrays import offsets, rebatch_by_text_bytes
from revisit.llm.token_encoder import TokenEncoder
from revisit.llm.token_shard import Shard, write_shard

SHARD_TEXT_BYTES = 256 * 1024 * 1024

_BLOCK_BYTES = 6 * 1024 * 1024
_MAX_OPEN_SHARDS = 8
_MANIFEST_SCHEMA = (
    "name string, last_key long, n_documents long, n_ids long, id_bytes long"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, ids array<int>"


@dataclass(frozen=True)
class TokenStore:
    """A sharded token store. ``folder`` must be accessible to Spark and Arrow on every executor."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        folder: str,
        tokenizer_file: str,
        end_id: int,
        shard_text_bytes: int = SHARD_TEXT_BYTES,
    ) -> TokenStore:
        """Tokenize ``documents`` (doc_id, text) into ``folder``, which must not contain a store.

        ``tokenizer_file`` is a ``tokenizers`` JSON file. Token ids use two bytes if all fit,
        otherwise four. Null or empty text is stored as just ``end_id``; text is never truncated.
        Rows with the same ``doc_id`` are all stored, sorted by text, and returned together. Rows
        with a null ``doc_id`` are dropped. Empty input produces a store with no shards.
        """
        spark = documents.sparkSession
        tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
        max_token_id = max(
            end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
        )
        id_bytes = 2 if max_token_id < 2**16 else 4
        tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer_json)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if (first_batch := next(batches, None)) is None:
                return
            # Each task has one core, but tokenizers uses every core on the machine by default.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            encoder = TokenEncoder(tokenizer_broadcast.value, end_id)
            shard_name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
            rebatched = rebatch_by_text_bytes(
                chain([first_batch], batches), _BLOCK_BYTES
            )
            encoded = (
                (batch["doc_id"].to_numpy(), encoder.encode(batch["text"]))
                for batch in rebatched
            )
            keys, n_ids = write_shard(
                f"{folder}/shards/{shard_name}", encoded, id_bytes
            )
            sizes = {
                "n_documents": [len(keys)],
                "n_ids": [n_ids],
                "id_bytes": [id_bytes],
            }
            yield pa.record_batch(
                {"name": [shard_name], "last_key": keys[-1:], **sizes}
            )

        text = F.make_valid_utf8(texts.text()).alias("text")
        valid_df = documents.select(texts.doc_id(), text).dropna(subset="doc_id")
        n_shards = texts.estimate_task_count(valid_df, shard_text_bytes)
        sorted_df = valid_df.repartitionByRange(
            n_shards, "doc_id"
        ).sortWithinPartitions("doc_id", "text")
        sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
            f"{folder}/manifest"
        )
        return cls(spark, folder)

    def read(self) -> DataFrame:
        """Read all documents as ``doc_id``, ``start`` (global token offset) and ``ids``."""
        layout = self._read_layout()

        def scan_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard_id in batch["id"].to_pylist():
                    yield from layout.documents(shard_id)

        n_shards = len(layout.names)
        return self.spark.range(0, n_shards, 1, max(1, n_shards)).mapInArrow(
            scan_shards, _DOCUMENT_SCHEMA
        )

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Like ``read``, for each ``doc_id`` in ``keys_df``. Null and unknown keys are ignored."""
        layout = self._read_layout()
        if not layout.names:
            return self.read()

        @F.arrow_udf("long")
        def get_shard_ids(doc_ids: pa.Array) -> pa.Array:
            return pa.array(layout.shard_of(doc_ids.to_numpy()))

        def fetch_from_shard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from layout.documents(
                    batch["shard"][0].as_py(), batch["doc_id"].to_numpy()
                )

        distinct_keys_df = keys_df.select(texts.doc_id()).dropna().distinct()
        sharded_keys_df = distinct_keys_df.withColumn("shard", get_shard_ids("doc_id"))
        return sharded_keys_df.groupBy("shard").applyInArrow(
            fetch_from_shard, _DOCUMENT_SCHEMA
        )

    def get(self, doc_id: int) -> list[list[int]]:
        """Return the token ids of each document with this key, read in the calling process."""
        layout, key = self._own_layout, np.array([doc_id])
        batches = (
            layout.documents(int(layout.shard_of(key)[0]), key) if layout.names else []
        )
        return [ids for batch in batches for ids in batch["ids"].to_pylist()]

    @cached_property
    def _own_layout(self) -> _Layout:
        return self._read_layout()

    def _read_layout(self) -> _Layout:
        manifest_df = self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{self.folder}/manifest"
        )
        return _Layout(self.folder, manifest_df.toArrow().sort_by("last_key"))


class _Layout:
    """Manifest metadata (about 70 bytes per shard) and a FIFO cache of open shards."""

    def __init__(self, folder: str, manifest: pa.Table) -> None:
        self.names = manifest["name"].to_pylist()
        self._folder = folder
        self._last_keys = manifest["last_key"].to_numpy()
        self._starts = offsets(manifest["n_ids"].to_numpy())
        self._id_bytes = manifest["id_bytes"].to_pylist()
        self._opened: dict[int, Shard] = {}

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the id of the only shard that can contain each key."""
        return np.searchsorted(self._last_keys[:-1], keys)

    def documents(
        self, shard_id: int, keys: np.ndarray | None = None
    ) -> Iterator[pa.RecordBatch]:
        """Look up ``keys`` (default: all) in a shard's index and yield the matching documents."""
        shard = self._open(shard_id)
        for indices, ids in shard.read(
            shard.find(np.unique(shard.keys) if keys is None else keys)
        ):
            starts = self._starts[shard_id] + shard.bounds[indices]
            yield pa.record_batch(
                {"doc_id": shard.keys[indices], "start": starts, "ids": ids}
            )

    def _open(self, shard_id: int) -> Shard:
        if shard_id not in self._opened:
            if len(self._opened) == _MAX_OPEN_SHARDS:
                del self._opened[next(iter(self._opened))]
            path_prefix = f"{self._folder}/shards/{self.names[shard_id]}"
            self._opened[shard_id] = Shard(path_prefix, self._id_bytes[shard_id])
        return self._opened[shard_id]
