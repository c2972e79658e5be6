"""Arrow and NumPy helpers for code that runs on the executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Per-row overhead added to the text size, so that a batch of empty texts is still bounded.
ROW_BYTES = 32


def rebatch_by_text_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows by ``text`` size, ending each batch with the row that reaches ``max_bytes``."""
    pending, remaining_bytes = [], max_bytes
    for batch in batches:
        bounds = offsets(pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES)
        start = 0
        while start < len(batch):
            stop = min(
                len(batch),
                int(np.searchsorted(bounds, bounds[start] + remaining_bytes)),
            )
            pending.append(batch.slice(start, stop - start))
            remaining_bytes -= bounds[stop] - bounds[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], max_bytes
                release_memory()
    if pending:
        yield pa.concat_batches(pending)
        release_memory()


def release_memory() -> None:
    """Return unused Arrow memory to the OS, as a reused worker would retain it across jobs."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string array and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, bounds, data = values.buffers()
    bounds = np.frombuffer(bounds, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array without copying. The inverse of ``to_bytes_and_offsets``."""
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def groups(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key in ascending order, with the indices at which it occurs."""
    order = np.argsort(keys, kind="stable")
    if len(order):
        for indices in np.split(order, np.flatnonzero(np.diff(keys[order])) + 1):
            yield int(keys[indices[0]]), indices


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
