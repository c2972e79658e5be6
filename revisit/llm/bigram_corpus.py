"""Partition a corpus for bigram counting so that frequent words do not cause task skew.

* A *block* stores consecutive documents, dictionary-encoded against its own vocabulary.
* A *shard* assigns ids to and counts the words that hash to it. Words are compared as bytes.
* A *cell* of a square grid counts the bigrams whose context maps to its row and whose word maps
  to its column. This spreads a frequent context across a whole row.

Blocks pre-aggregate, sending each distinct word to its shard and each distinct bigram to its cell
only once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from revisit.llm.arrays import (
    binary_array,
    to_bytes_and_offsets,
    groups,
    offsets,
    rebatch_by_text_bytes,
)
from revisit.llm.parcels import (
    MESSAGE_SCHEMA,
    Inbox,
    Message,
    MessageStore,
    serialize_messages,
    dispatch_messages,
)

# Minimum text per message, which keeps the message count linear in the corpus size. Every block
# writes to every cell, so on a very large corpus both must grow with the square root of its size.
_TEXT_BYTES_PER_MESSAGE = 2000


@dataclass(frozen=True)
class Grid:
    """A grid of ``side`` x ``side`` cells, with an equal number of shards.

    A word's shard is its id modulo the number of shards.
    """

    side: int

    @property
    def shards(self) -> int:
        return self.side**2

    def narrow(self, addresses: np.ndarray) -> np.ndarray:
        """Downcast cell or shard ids to the smallest dtype that fits, for faster sorting."""
        return addresses.astype(np.min_scalar_type(self.shards))

    def locate(
        self, context_ids: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bigram's cell and its key within that cell. Keys sort by (context, word)."""
        (high, row), (low, column) = np.divmod(context_ids, self.side), np.divmod(
            word_ids, self.side
        )
        return self.narrow(row * self.side + column), high << 32 | low

    def bigrams(self, cell: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode a cell's keys into context ids and word ids. The inverse of ``locate``."""
        row, column = divmod(cell, self.side)
        return (keys >> 32) * self.side + row, (keys & 0xFFFFFFFF) * self.side + column


@dataclass(frozen=True)
class BigramCorpus:
    """The materialized messages of a partitioned corpus.

    ``blocks`` holds each block's ``text``. ``words`` holds each shard's ``word_counts`` and the
    ``word_numbers`` it returned to each block. ``bigrams`` holds the messages from blocks to cells.
    ``n_tokens`` and ``n_types`` are the total and distinct counts of training tokens.
    """

    grid: Grid
    blocks: MessageStore
    words: MessageStore
    bigrams: MessageStore
    n_tokens: int
    n_types: int

    @classmethod
    def of(cls, df: DataFrame, block_bytes: int) -> BigramCorpus:
        """Build a corpus from a non-empty DataFrame of (doc_id, text, training)."""
        corpus_size = df.agg(F.sum(F.length("text") + 1)).first()[0]
        block_bytes = max(
            block_bytes, math.isqrt(corpus_size * _TEXT_BYTES_PER_MESSAGE // 2)
        )
        grid = Grid(max(2, math.ceil(math.sqrt(corpus_size / (2 * block_bytes)))))

        def split_into_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_address = TaskContext.get().partitionId() << 32
            for address, block in enumerate(
                rebatch_by_text_bytes(batches, block_bytes), first_address
            ):
                yield serialize_messages(address, _emit_words(address, block, grid))

        blocks = MessageStore.of(df.mapInArrow(split_into_blocks, MESSAGE_SCHEMA))
        words = MessageStore.of(
            dispatch_messages(_assign_word_ids, blocks.only("words"))
        )
        block_inputs = (blocks.only("text"), words.only("word_numbers"))
        bigrams = MessageStore.of(
            dispatch_messages(partial(_emit_bigrams, grid=grid), *block_inputs)
        )
        return cls(grid, blocks, words, bigrams, *words.total("sizes").tolist())


class Block:
    """A block of documents, reconstructed from its ``text`` and ``word_numbers`` messages.

    ``tokens``, ``contexts`` and ``words`` are indices into the block's vocabulary. The last two
    define its distinct bigrams, and ``bigram_of`` maps each token to the index of its bigram.
    """

    def __init__(self, inbox: Inbox, grid: Grid) -> None:
        doc_ids, is_null_id, self.lengths, self.training, self.tokens, self.shard_of = (
            inbox.own("text")
        )
        self.doc_ids = pa.array(doc_ids, mask=is_null_id)
        (local_ids,) = inbox.answers("word_numbers", self.shard_of)
        word_ids = local_ids.astype(np.int64) * grid.shards + self.shard_of
        id_order = np.argsort(word_ids)
        ranks = np.argsort(id_order)[self.tokens]
        # Every document ends with the end token, so rolling makes it each first word's context.
        pairs, self.bigram_of = np.unique(
            np.roll(ranks, 1) << 32 | ranks, return_inverse=True
        )
        self.contexts = id_order[pairs >> 32]
        self.words = id_order[pairs & 0xFFFFFFFF]
        self.cell_of, self.keys = grid.locate(
            word_ids[self.contexts], word_ids[self.words]
        )

    def per_document(self, token_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(token_values, offsets(self.lengths)[:-1])


class Cell:
    """A cell's sorted distinct ``keys`` and training counts, from its ``bigrams`` messages."""

    def __init__(self, inbox: Inbox) -> None:
        self._blocks, payloads = zip(*inbox.each("bigrams"))
        key_deltas, counts = zip(*payloads)
        keys = np.concatenate(list(map(np.cumsum, key_deltas)))
        self.keys, self._key_of = np.unique(keys, return_inverse=True)
        self.counts = np.bincount(self._key_of, np.concatenate(counts)).astype(np.int64)
        self._cuts = offsets(list(map(len, key_deltas)))[1:-1]

    def mentions(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pair each source block with the indices of the keys it sent."""
        return zip(self._blocks, np.split(self._key_of, self._cuts))


def tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all tokens and the token count of each text. The end token is the empty string."""
    padded = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(padded.view(pa.string())))
    words = word_lists.values.view(pa.binary())
    bounds = word_lists.offsets.to_numpy()
    is_token = pc.binary_length(words).to_numpy() > 0
    is_token[bounds[1:] - 1] = True
    return words.filter(is_token).dictionary_encode(), np.diff(
        offsets(is_token)[bounds]
    )


def _emit_words(address: int, block: pa.RecordBatch, grid: Grid) -> Iterator[Message]:
    encoded, lengths = tokenize(block["text"])
    words = encoded.dictionary
    tokens = encoded.indices.to_numpy()
    is_training = block["training"].to_numpy(zero_copy_only=False)
    counts = np.bincount(tokens[np.repeat(is_training, lengths)], minlength=len(words))
    hashes = np.fromiter(
        map(xxh3_64_intdigest, words.to_pylist()), np.uint64, len(words)
    )
    shard_ids = grid.narrow(hashes % np.uint64(grid.shards))
    for shard, indices in groups(shard_ids):
        data, bounds = to_bytes_and_offsets(words.take(indices))
        yield "words", shard, [data, np.diff(bounds), counts[indices]]
    doc_ids = block["doc_id"].fill_null(0).to_numpy()
    is_null_id = block["doc_id"].is_null().to_numpy(zero_copy_only=False)
    yield "text", address, [
        doc_ids,
        is_null_id,
        lengths,
        is_training,
        tokens,
        shard_ids,
    ]


def _assign_word_ids(inbox: Inbox) -> Iterator[Message]:
    """Assign shard-local word ids in byte order, so they do not depend on the source blocks."""
    blocks, payloads = zip(*inbox.each("words"))
    data, lengths, counts = (np.concatenate(parts) for parts in zip(*payloads))
    encoded = binary_array(data, offsets(lengths)).dictionary_encode()
    local_ids = (pc.rank(encoded.dictionary).to_numpy() - 1).astype(np.int32)[
        encoded.indices
    ]
    word_counts = np.bincount(local_ids, counts).astype(np.int64)
    yield "word_counts", inbox.address, [word_counts]
    yield "sizes", inbox.address, [
        np.array([word_counts.sum(), np.count_nonzero(word_counts)])
    ]
    split_points = offsets([len(payload[1]) for payload in payloads])[1:-1]
    for block, block_word_ids in zip(blocks, np.split(local_ids, split_points)):
        yield "word_numbers", block, [block_word_ids]


def _emit_bigrams(inbox: Inbox, grid: Grid) -> Iterator[Message]:
    block = Block(inbox, grid)
    training_bigrams = block.bigram_of[np.repeat(block.training, block.lengths)]
    counts = np.bincount(training_bigrams, minlength=len(block.keys)).astype(np.int32)
    for cell, indices in groups(block.cell_of):
        yield "bigrams", cell, [
            np.diff(block.keys[indices], prepend=0),
            counts[indices],
        ]
