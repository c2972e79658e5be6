"""Message passing that shuffles whole arrays instead of one row per element.

A message is a single row that carries NumPy arrays from one logical partition to another. Shuffling
messages costs a few bytes per element, with no per-element overhead in the JVM.
"""

from __future__ import annotations

import io
import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from revisit.sources import scratch
from revisit.sources.files import OwnedFolder

MESSAGE_SCHEMA = "kind string, receiver long, sender long, body binary"

# Message bodies are large and already compressed, so check the row group size after every row.
_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
}

Message = tuple[str, int, list[np.ndarray]]


def pack(arrays: list[np.ndarray]) -> bytes:
    """Serialize arrays as compressed byte planes, omitting high-order planes that are all zero."""
    header, chunks = [], []
    for array in map(np.ascontiguousarray, arrays):
        max_value = int(array.view(f"<u{array.itemsize}").max(initial=0))
        planes = _to_byte_planes(array)[: math.ceil(max_value.bit_length() / 8)]
        compressed = [
            pa.compress(plane.tobytes(), "zstd", asbytes=True) for plane in planes
        ]
        header.append((array.dtype.str, array.shape, list(map(len, compressed))))
        chunks += compressed
    return b"".join([json.dumps(header).encode(), b"\n", *chunks])


def unpack(body: bytes) -> list[np.ndarray]:
    stream = io.BytesIO(body)
    arrays = []
    for dtype, shape, sizes in json.loads(stream.readline()):
        array = np.zeros(shape, dtype)
        for plane, size in zip(_to_byte_planes(array), sizes):
            plane[:] = np.frombuffer(
                pa.decompress(stream.read(size), array.size, "zstd"), np.uint8
            )
        arrays.append(array)
    return arrays


def _to_byte_planes(array: np.ndarray) -> np.ndarray:
    return array.reshape(-1).view(np.uint8).reshape(-1, array.itemsize).T


def serialize_messages(sender: int, messages: Iterable[Message]) -> pa.RecordBatch:
    """Serialize (kind, receiver, arrays) messages into a record batch with ``MESSAGE_SCHEMA``."""
    rows = [
        (kind, receiver, sender, pack(arrays)) for kind, receiver, arrays in messages
    ]
    types = {
        "kind": pa.string(),
        "receiver": pa.int64(),
        "sender": pa.int64(),
        "body": pa.binary(),
    }
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(types)))


class Inbox:
    """All messages for the receiver identified by ``address``."""

    def __init__(self, rows: pa.Table) -> None:
        self.address = rows["receiver"][0].as_py()
        self._bodies = defaultdict(dict)
        for kind, sender, body in zip(rows["kind"], rows["sender"], rows["body"]):
            self._bodies[kind.as_py()][sender.as_py()] = body

    def each(self, kind: str) -> Iterator[tuple[int, list[np.ndarray]]]:
        """Yield (sender, arrays) for each message of the given kind, in ascending sender order."""
        for sender in sorted(self._bodies[kind]):
            yield sender, unpack(self._bodies[kind][sender].as_py())

    def own(self, kind: str) -> list[np.ndarray]:
        """Return the arrays of the given kind that this receiver sent to itself."""
        return unpack(self._bodies[kind][self.address].as_py())

    def answers(self, kind: str, destinations: np.ndarray) -> list[np.ndarray]:
        """Return responses in request order, where item ``i`` was sent to ``destinations[i]``."""
        order = np.argsort(destinations, kind="stable")
        arrays = []
        for chunks in zip(*(response for _, response in self.each(kind))):
            concatenated = np.concatenate(chunks)
            arrays.append(np.empty_like(concatenated))
            arrays[-1][order] = concatenated
        return arrays


def group_by_receiver(*message_dfs: DataFrame) -> GroupedData:
    return reduce(lambda acc, df: acc.unionByName(df), message_dfs).groupBy("receiver")


def dispatch_messages(
    handler: Callable[[Inbox], Iterable[Message]], *message_dfs: DataFrame
) -> DataFrame:
    """Call ``handler`` once per receiver in ``message_dfs`` and return the outgoing messages."""

    def handle(rows: pa.Table) -> pa.Table:
        inbox = Inbox(rows)
        return pa.table(serialize_messages(inbox.address, handler(inbox)))

    return group_by_receiver(*message_dfs).applyInArrow(handle, MESSAGE_SCHEMA)


@dataclass(frozen=True)
class MessageStore:
    """Messages in shared scratch storage, partitioned by kind so each can be read separately."""

    rows: DataFrame
    folder: OwnedFolder

    @classmethod
    def of(cls, messages: DataFrame) -> MessageStore:
        spark = messages.sparkSession
        folder = scratch.new_folder(spark)
        messages.write.mode("append").options(**_WRITE_OPTIONS).partitionBy(
            "kind"
        ).parquet(folder.uri)
        return cls(spark.read.schema(MESSAGE_SCHEMA).parquet(folder.uri), folder)

    def only(self, *kinds: str) -> DataFrame:
        return self.rows.filter(F.col("kind").isin(*kinds))

    def returned(self, kind: str) -> DataFrame:
        """Return messages of the given kind with sender and receiver swapped."""
        swapped = {"receiver": F.col("sender"), "sender": F.col("receiver")}
        return self.only(kind).withColumns(swapped)

    def total(self, kind: str) -> np.ndarray:
        """Sum messages of the given kind element-wise. Each must hold a single small array."""
        return self.only(kind).rdd.map(lambda message: unpack(message.body)[0]).sum()
