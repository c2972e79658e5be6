"""The vocabulary of a byte-level BPE tokenizer."""

from __future__ import annotations

import heapq
from base64 import b64decode
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path


@dataclass(frozen=True)
class MergeRanks:
    """Maps token bytes to ids. Each id is also a merge rank, and lower ranks merge first."""

    ids: Mapping[bytes, int]

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ids for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def load(cls, path: str) -> MergeRanks:
        """Load a ``.tiktoken`` file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls({b64decode(token): int(rank) for token, rank in filter(None, lines)})

    def pieces(self) -> list[bytes | None]:
        """Return token bytes indexed by id, with None for unassigned ids."""
        id_to_token = {rank: token for token, rank in self.ids.items()}
        return [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)]

    def merges(self) -> Iterator[tuple[int, int, int]]:
        """Yield (left id, right id, merged id) for each pair whose concatenation is a token."""
        for token, rank in self.ids.items():
            for split in range(1, len(token)):
                if token[:split] in self.ids and token[split:] in self.ids:
                    yield self.ids[token[:split]], self.ids[token[split:]], rank

    def cut(self, word: bytes) -> list[bytes]:
        """Tokenize a word by applying BPE merges in rank order, in O(n log n) time."""
        next_pos = {start: start + 1 for start in range(len(word))}
        prev_pos = {start + 1: start for start in range(len(word))}
        heap = []

        def push_candidate(start: int | None) -> None:
            end = next_pos.get(next_pos.get(start))
            if end and word[start:end] in self.ids:
                heapq.heappush(heap, (self.ids[word[start:end]], start, end))

        for start in range(len(word)):
            push_candidate(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            if next_pos.get(next_pos.get(start)) == end:
                del next_pos[next_pos[start]]
                next_pos[start], prev_pos[end] = end, start
                push_candidate(start)
                push_candidate(prev_pos.get(start))
        return [word[start:end] for start, end in next_pos.items()]
