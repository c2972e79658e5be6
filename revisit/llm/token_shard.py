"""Read and write the two files of a token store shard. All numbers are little-endian.

``NAME.ids`` contains only the documents' token ids, concatenated in key order, so a trainer can
memory-map it. ``NAME.idx`` is a sequence of ``.npy`` arrays: the document keys and offsets, the two
arrays of a minimal perfect hash of the keys, and the hash slots. Each slot stores a fingerprint,
used to reject unknown keys, and the range of documents with that key.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs

from revisit.llm.arrays import list_array, offsets, splitmix64
from revisit.llm.perfect_hash import PerfectHash

_SLOT_DTYPE = np.dtype([("fingerprint", "<u8"), ("first", "<u4"), ("count", "<u4")])
_IDS_PER_READ = 2_000_000


def write_shard(
    path_prefix: str, batches: Iterable[tuple[np.ndarray, pa.ListArray]], id_bytes: int
) -> tuple[np.ndarray, int]:
    """Write (keys, token id lists) batches sorted by key. Returns the keys and the token count."""
    filesystem, path = _resolve_filesystem(path_prefix)
    filesystem.create_dir(path.rpartition("/")[0])
    key_arrays, lengths = [], []
    with filesystem.open_output_stream(f"{path}.ids") as ids_file:
        for batch_keys, ids in batches:
            ids_file.write(ids.flatten().to_numpy().astype(f"<u{id_bytes}"))
            key_arrays.append(batch_keys.copy())
            lengths.append(ids.value_lengths().to_numpy())
    keys = np.concatenate(key_arrays)
    doc_offsets = offsets(np.concatenate(lengths))

    key_ranges = np.unique(_fingerprints(keys), return_index=True, return_counts=True)
    perfect_hash = PerfectHash.build(key_ranges[0])
    slots = np.empty(len(key_ranges[0]), _SLOT_DTYPE)
    slots[perfect_hash.slots(key_ranges[0])] = np.rec.fromarrays(
        key_ranges, dtype=_SLOT_DTYPE
    )
    with filesystem.open_output_stream(f"{path}.idx") as index_file:
        for array in (
            keys,
            doc_offsets,
            perfect_hash.level_words,
            perfect_hash.words,
            slots,
        ):
            np.lib.format.write_array(index_file, array)
    return keys, int(doc_offsets[-1])


class Shard:
    """A shard reader. The index is held in memory, so fetching a document takes a single read."""

    def __init__(self, path_prefix: str, id_bytes: int) -> None:
        self._system, self._path = _resolve_filesystem(path_prefix)
        self._id_bytes = id_bytes
        with self._system.open_input_stream(f"{self._path}.idx") as index_file:
            arrays = [np.lib.format.read_array(index_file) for _ in range(5)]
        self.keys, self.bounds, level_words, words, self._slots = arrays
        self._perfect = PerfectHash(level_words, words)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the sorted indices of the documents matching ``keys``, which must be distinct."""
        fingerprints = _fingerprints(keys)
        slots = self._slots[self._perfect.slots(fingerprints)]
        slots = slots[slots["fingerprint"] == fingerprints]
        starts = offsets(slots["count"])
        shifts = np.repeat(slots["first"] - starts[:-1], slots["count"])
        return np.sort(np.arange(starts[-1]) + shifts)

    def read(self, indices: np.ndarray) -> Iterator[tuple[np.ndarray, pa.ListArray]]:
        """Yield the sorted ``indices`` in batches with their ids, coalescing adjacent reads."""
        if not len(indices):
            return
        split_mask = (np.diff(indices) != 1) | (
            np.diff(self.bounds[indices] // _IDS_PER_READ) != 0
        )
        split_points = [0, *(np.flatnonzero(split_mask) + 1), len(indices)]
        with self._system.open_input_file(f"{self._path}.ids") as ids_file:
            for batch in (
                indices[start:stop] for start, stop in pairwise(split_points)
            ):
                doc_offsets = self.bounds[batch[0] : batch[-1] + 2]
                start_byte, end_byte = doc_offsets[[0, -1]] * self._id_bytes
                ids = np.frombuffer(
                    ids_file.read_at(end_byte - start_byte, start_byte),
                    f"<u{self._id_bytes}",
                )
                yield batch, list_array(
                    ids.astype(np.int32), doc_offsets - doc_offsets[0]
                )


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    """Hash keys bijectively, so an unknown key never collides with a stored one."""
    return splitmix64(keys.astype(np.int64).view(np.uint64))


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    scheme, separator, rest = uri.partition(":/")
    if not separator:
        return fs.LocalFileSystem(), uri
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:/{rest}" if scheme == "s3a" else uri)
