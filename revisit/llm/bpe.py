"""Byte-level BPE implemented with Spark higher-order functions.

Each task indexes the distinct words in its documents and emits each word once, before the first
document that uses it. ``aggregate`` applies the ranked merges to the bytes of those words, looking
up ranks in a literal map, and each document is then assembled from the token ids of its words.
There is no shuffle, so even a word that makes up a third of the corpus is encoded only once per
task. Decoding concatenates the bytes of each token.
"""

import json
from base64 import b64encode
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revisit import settings
from revisit.llm import texts
from revisit.llm.arrays import (
    to_bytes_and_offsets,
    list_array,
    release_memory,
    rebatch_by_text_bytes,
)
from revisit.llm.chunks import (
    SPLIT_PATTERN,
    ChunkedTexts,
    AppendableLists,
    ChunkCache,
    gather_and_concat,
)
from revisit.llm.ranks import MergeRanks
from revisit.llm.staging import use_small_batches
from revisit.sources import scratch

TASK_BYTES = 256 * 1024 * 1024

_BLOCK_BYTES = 2 * 1024 * 1024
# Merging is quadratic in word length, so longer words are first split at token boundaries.
_MAX_WORD_LENGTH = 200
_ID_MASK = 2**32 - 1
_NO_MERGE = 2**62

# A row holds either a word's index and bytes, or a document's id and word indices. Both share one
# list column because Spark takes quadratic time to convert a run of null lists to Arrow.
_WORD_OR_TEXT_SCHEMA = "number int, doc_id long, items array<int>"
_TOKEN_IDS_SCHEMA = "doc_id long, ids array<int>"
_ONE_TASK_PER_FILE = {
    "spark.sql.files.maxPartitionBytes": 2**40,
    "spark.sql.files.openCostInBytes": 2**40,
}


def encode(
    documents: DataFrame,
    ranks: MergeRanks,
    pattern: str = SPLIT_PATTERN,
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Tokenize ``documents`` (doc_id, text), returning each ``doc_id`` with its token ``ids``.

    Each match of ``pattern`` is encoded independently, and there are no special tokens. For a
    BPE-trained vocabulary, the ids match tiktoken's. Small partitions are coalesced into tasks of
    about ``task_bytes``, because larger tasks see a lower proportion of new words.

    Null or empty text produces no ids, and texts and words are never truncated. Duplicate rows and
    rows with a null id each produce an output row. Empty input produces empty output.
    """
    return _apply_bpe_merges(documents, ranks, pattern, task_bytes).mapInArrow(
        _assemble_documents, _TOKEN_IDS_SCHEMA
    )


def encode_in_two_passes(
    documents: DataFrame,
    ranks: MergeRanks,
    pattern: str = SPLIT_PATTERN,
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Like ``encode``, but use one Python worker per task instead of two to save executor memory.

    The encoded words and the result are staged in the shared scratch directory.
    """
    merged_df = scratch.stage(_apply_bpe_merges(documents, ranks, pattern, task_bytes))
    with settings.overridden(documents.sparkSession, _ONE_TASK_PER_FILE):
        return scratch.stage(
            merged_df.mapInArrow(_assemble_documents, _TOKEN_IDS_SCHEMA)
        )


def _apply_bpe_merges(
    documents: DataFrame, ranks: MergeRanks, pattern: str, task_bytes: int
) -> DataFrame:
    """Return ``_WORD_OR_TEXT_SCHEMA`` rows with each word's bytes replaced by its token ids."""
    use_small_batches(documents.sparkSession)
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(dict(ranks.ids))

    def pretokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = _WordSplitter(
            pattern, lambda word: MergeRanks(broadcast_vocab.value).cut(word)
        )
        for block in rebatch_by_text_bytes(batches, _BLOCK_BYTES):
            yield from splitter.rows(block)

    text_df = documents.select(texts.doc_id(), texts.text_bytes())
    items = F.col("items")
    return (
        text_df.coalesce(texts.estimate_task_count(text_df, task_bytes))
        .mapInArrow(pretokenize, _WORD_OR_TEXT_SCHEMA)
        .withColumn(
            "items", F.when(F.isnull("number"), items).otherwise(merged(items, ranks))
        )
    )


def decode_ids(ids: Column, ranks: MergeRanks) -> Column:
    """Decode an array of token ids to bytes. Null returns null; an unknown id raises an error."""
    base64_pieces = [
        piece if piece is None else b64encode(piece).decode()
        for piece in ranks.pieces()
    ]
    pieces = _literal(base64_pieces, "array<binary>").cast("array<string>")

    def decode_token(token_id: Column) -> Column:
        unknown_id_error = F.raise_error(
            F.format_string("no token has the id %s", token_id)
        )
        return F.coalesce(F.get(pieces, token_id), unknown_id_error)

    # Neither the casts nor array_join decode UTF-8, so partial multibyte characters are preserved.
    return F.array_join(F.transform(ids, decode_token), "").cast("binary")


def merged(word: Column, ranks: MergeRanks) -> Column:
    """Encode a word, given as an array of byte values, into token ids. Null returns null.

    The accumulator packs each token into a long: its id in the low 32 bits, and the rank of merging
    it with the next token in the high 32 bits. The minimum therefore identifies the next merge.
    """
    byte_ids = _literal(
        [ranks.ids[bytes([byte])] for byte in range(256)], "array<long>"
    )
    sentinel = F.lit(len(ranks.pieces())).cast("long")
    # Spark map lookups are linear scans, so the rank map is hashed into many small buckets.
    # There are more buckets than token ids, so the left id alone is a unique key within a bucket.
    bucket_mask = 2 ** len(ranks.pieces()).bit_length() - 1
    buckets = [{} for _ in range(bucket_mask + 1)]
    for left, right, rank in ranks.merges():
        buckets[(left << 7 ^ right) & bucket_mask][left] = rank << 32 | left

    def apply_merges(rank_map: Column) -> Column:
        def pack_token(left: Column, right: Column) -> Column:
            bucket = F.shiftleft(left, 7).bitwiseXOR(right).bitwiseAND(bucket_mask)
            return F.coalesce(rank_map[bucket][left], left.bitwiseOR(_NO_MERGE))

        def merge_pair(tokens: Column, best_merge: Column, pos: Column) -> Column:
            """Merge the token at ``pos`` with the next one and update the previous token's rank."""
            merged_id = F.shiftright(best_merge, 32)
            prev_id, next_id = (
                tokens[pos + offset].bitwiseAND(_ID_MASK) for offset in (-2, 1)
            )
            updated = F.array(
                pack_token(prev_id, merged_id), pack_token(merged_id, next_id)
            )
            suffix = F.slice(tokens, pos + 2, F.size(tokens))
            return F.flatten(F.array(F.slice(tokens, 1, pos - 2), updated, suffix))

        def merge_step(tokens: Column, _: Column) -> Column:
            def apply_best_merge(best_merge: Column) -> Column:
                first_pos = F.array_position(tokens, best_merge).cast("int")
                merged_tokens = _let(
                    first_pos, lambda pos: merge_pair(tokens, best_merge, pos)
                )
                return F.when(best_merge < _NO_MERGE, merged_tokens).otherwise(tokens)

            return _let(F.array_min(tokens), apply_best_merge)

        def pack_ids(ids: Column) -> Column:
            return F.transform(
                ids, lambda left, index: pack_token(left, F.get(ids, index + 1))
            )

        def unpack_ids(tokens: Column) -> Column:
            unpadded = F.slice(tokens, 2, F.size(tokens) - 2)
            return F.transform(
                unpadded, lambda token: token.bitwiseAND(_ID_MASK).cast("int")
            )

        # Pad both ends with a sentinel id that never merges, so every pair has two neighbors.
        ids = F.concat(
            F.array(sentinel),
            F.transform(word, lambda byte: byte_ids[byte]),
            F.array(sentinel),
        )
        return F.aggregate(word, _let(ids, pack_ids), merge_step, unpack_ids)

    return _let(
        _literal(buckets, "array<map<string, long>>").cast("array<map<long, long>>"),
        apply_merges,
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, which is evaluated once however often it is referenced."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, body)


def _literal(value: list, data_type: str) -> Column:
    """Pass a large constant as one JSON string, which the optimizer folds into a literal."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


class _WordSplitter:
    """Splits one task's documents into indexed words. Indices reset to 0 when the cache is full."""

    def __init__(self, pattern: str, cut: Callable[[bytes], list[bytes]]) -> None:
        self._matcher = regex.compile(pattern)
        self._cut = cut
        self._chunked = (
            ChunkedTexts.at_spaces if pattern == SPLIT_PATTERN else ChunkedTexts.uncut
        )
        self._chunks = ChunkCache()
        self._words = ChunkCache()
        self._unsent: list[pa.RecordBatch] = []

    def rows(self, block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield the block's previously unseen words, followed by its documents."""
        if self._chunks.is_full:
            self._chunks, self._words = ChunkCache(), ChunkCache()
        chunked = self._chunked(block["text"])
        word_indices = gather_and_concat(
            chunked.texts, self._chunks.lists(chunked.distinct, self._split)
        )
        if self._unsent:
            yield self._unsent.pop()
        yield _to_record_batch(
            pa.nulls(len(block), pa.int32()), block["doc_id"], word_indices
        )

    def _split(self, chunks: pa.Array) -> pa.ListArray:
        words, bounds = [], [0]
        for chunk in chunks.to_numpy(zero_copy_only=False):
            for match in self._matcher.finditer(
                chunk.decode("utf-8", "surrogateescape")
            ):
                word = match[0].encode("utf-8", "surrogateescape")
                words += self._cut(word) if len(word) > _MAX_WORD_LENGTH else (word,)
            bounds.append(len(words))
        encoded = pa.array(words, pa.large_binary()).dictionary_encode()
        word_indices = self._words.lists(encoded.dictionary, self._number)
        return gather_and_concat(
            list_array(encoded.indices, np.array(bounds)), word_indices
        )

    def _number(self, words: pa.Array) -> pa.ListArray:
        word_indices = pa.array(
            len(self._words) + np.arange(len(words), dtype=np.int32)
        )
        data, bounds = to_bytes_and_offsets(words)
        word_bytes = list_array(data.astype(np.int32), bounds)
        self._unsent.append(
            _to_record_batch(word_indices, pa.nulls(len(words), pa.int64()), word_bytes)
        )
        return list_array(word_indices, np.arange(len(words) + 1))


def _to_record_batch(
    word_indices: pa.Array, doc_ids: pa.Array, items: pa.ListArray
) -> pa.RecordBatch:
    return pa.record_batch({"number": word_indices, "doc_id": doc_ids, "items": items})


def _assemble_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assemble each document's token ids from the words emitted earlier in the same task."""
    word_tokens = AppendableLists()
    for batch in batches:
        is_word = batch["number"].is_valid().to_numpy(zero_copy_only=False)
        for start, stop in pairwise(
            [0, *(np.flatnonzero(np.diff(is_word)) + 1), len(batch)]
        ):
            run = batch.slice(start, stop - start)
            if is_word[start]:
                word_tokens = (
                    word_tokens if run["number"][0].as_py() else AppendableLists()
                )
                word_tokens.extend(run["items"])
            else:
                ids = gather_and_concat(run["items"], word_tokens.view())
                yield pa.record_batch({"doc_id": run["doc_id"], "ids": ids})
                release_memory()
