"""Split texts at guaranteed token boundaries, so that each distinct chunk is encoded only once."""

from __future__ import annotations

from array import array
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from revisit.llm.arrays import binary_array, to_bytes_and_offsets, list_array

# Pre-tokenization pattern for GPT-2-style byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The last two UTF-8 bytes of every non-ASCII whitespace character.
_WIDE_SPACE_ENDS = [
    int.from_bytes(character.encode()[-2:])
    for character in map(chr, range(0x80, 0x3001))
    if character.isspace()
]

_MEMO_BYTES = 48 * 1024 * 1024


def find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets where a space or line feed follows a non-whitespace character.

    No match of ``SPLIT_PATTERN`` spans such a boundary or looks ahead across it.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20)
    after_non_ascii = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    preceding_bytes = (
        data[after_non_ascii - 2].astype(np.uint16) << 8 | data[after_non_ascii - 1]
    )
    is_boundary[after_non_ascii] = ~np.isin(preceding_bytes, _WIDE_SPACE_ENDS)
    return is_boundary


@dataclass(frozen=True)
class ChunkedTexts:
    """Texts dictionary-encoded as lists of indices into their ``distinct`` byte chunks."""

    distinct: pa.Array
    texts: pa.ListArray

    @classmethod
    def at_spaces(cls, texts: pa.Array) -> ChunkedTexts:
        """Split texts at every boundary reported by ``find_safe_boundaries``."""
        data, bounds = to_bytes_and_offsets(texts)
        is_boundary = find_safe_boundaries(data)
        is_boundary[bounds] = True
        chunk_bounds = np.flatnonzero(is_boundary)
        chunks = binary_array(data, chunk_bounds).dictionary_encode()
        return cls(
            chunks.dictionary,
            list_array(chunks.indices, np.searchsorted(chunk_bounds, bounds)),
        )

    @classmethod
    def uncut(cls, texts: pa.Array) -> ChunkedTexts:
        """Treat each text as a single chunk, which is safe for any tokenizer."""
        chunks = texts.cast(pa.large_binary()).dictionary_encode()
        return cls(
            chunks.dictionary, list_array(chunks.indices, np.arange(len(texts) + 1))
        )


class AppendableLists:
    """A buffer of integer lists that supports appending without copying the existing lists."""

    def __init__(self) -> None:
        self._numbers = array("i")
        self._bounds = array("i", [0])

    def extend(self, lists: pa.ListArray) -> None:
        self._bounds.extend(
            (len(self._numbers) + np.cumsum(lists.value_lengths())).tolist()
        )
        self._numbers.frombytes(lists.flatten().to_numpy().astype(np.int32).tobytes())

    def view(self) -> pa.ListArray:
        """Return a zero-copy view of all lists. It must be released before the next ``extend``."""
        return list_array(np.asarray(self._numbers), np.asarray(self._bounds))


class ChunkCache:
    """A cache from byte strings to integer lists, with only a few bytes of overhead per entry."""

    def __init__(self) -> None:
        # Keys are only ever scanned, so the Arrow chunks never need to be combined.
        self._keys = pa.chunked_array([], pa.binary())
        self._lists = AppendableLists()

    def __len__(self) -> int:
        return len(self._keys)

    @property
    def is_full(self) -> bool:
        """Whether the cache has exceeded its size limit and should be replaced."""
        return self._keys.nbytes + self._lists.view().nbytes > _MEMO_BYTES

    def lists(
        self, keys: pa.Array, compute: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return each key's list, calling ``compute`` for cache misses. Keys must be distinct."""
        keys = keys.cast(pa.binary())
        request_indices = pc.index_in(self._keys, keys)
        cache_indices = np.full(len(keys), -1)
        cache_indices[request_indices.drop_null().to_numpy()] = np.flatnonzero(
            request_indices.is_valid().to_numpy()
        )
        missing_keys = keys.filter(cache_indices < 0)
        if len(missing_keys):
            cache_indices[cache_indices < 0] = len(self) + np.arange(len(missing_keys))
            self._lists.extend(compute(missing_keys))
            self._keys = pa.chunked_array([*self._keys.chunks, missing_keys])
        return self._lists.view().take(cache_indices)


def gather_and_concat(indices: pa.ListArray, lists: pa.ListArray) -> pa.ListArray:
    """For each row of ``indices``, concatenate the ``lists`` at those indices."""
    gathered = lists.take(indices.flatten())
    bounds = indices.offsets.to_numpy()
    return pa.ListArray.from_arrays(
        gathered.offsets.take(bounds - bounds[0]), gathered.values
    )
