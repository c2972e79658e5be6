"""Batch tokenization with the ``tokenizers`` library, caching results for repeated chunks."""

from array import array
from itertools import batched

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from revisit.llm.arrays import binary_array, to_bytes_and_offsets, list_array, offsets
from revisit.llm.chunks import (
    ChunkedTexts,
    ChunkCache,
    find_safe_boundaries,
    gather_and_concat,
)

_BATCH_SIZE = 128


class TokenEncoder:
    """Encodes texts like ``encode(text, add_special_tokens=False)`` and appends ``end_id``.

    Special token strings in the input are treated as plain text. If the tokenizer is guaranteed to
    split at spaces, each distinct space-delimited chunk is encoded once and cached.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._token_bytes = _token_bytes(self._tokenizer)
        self._memo = ChunkCache()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        ids = self._ask(texts) if self._token_bytes is None else self._by_chunks(texts)
        token_offsets = ids.offsets.to_numpy()
        terminated_ids = np.insert(
            ids.values.to_numpy(), token_offsets[1:], self._end_id
        )
        return list_array(terminated_ids, token_offsets + np.arange(len(token_offsets)))

    def _by_chunks(self, texts: pa.Array) -> pa.ListArray:
        if self._memo.is_full:
            self._memo = ChunkCache()
        chunked = ChunkedTexts.at_spaces(texts)
        return gather_and_concat(
            chunked.texts, self._memo.lists(chunked.distinct, self._ask_together)
        )

    def _ask_together(self, chunks: pa.Array) -> pa.ListArray:
        """Concatenate chunks at safe boundaries, encode them, and split the ids by byte offset."""
        data, byte_offsets = to_bytes_and_offsets(chunks)
        split_mask = ~find_safe_boundaries(data)[byte_offsets]
        split_mask[::_BATCH_SIZE] = True
        ids = self._ask(binary_array(data, byte_offsets[split_mask])).values
        return list_array(
            ids, np.searchsorted(offsets(self._token_bytes[ids]), byte_offsets)
        )

    def _ask(self, texts: pa.Array) -> pa.ListArray:
        ids, token_offsets = array("i"), [0]
        for batch in batched(texts.cast(pa.large_string()).to_pylist(), _BATCH_SIZE):
            for encoding in self._tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            ):
                ids.extend(encoding.ids)
                token_offsets.append(len(ids))
        return list_array(np.asarray(ids), np.array(token_offsets))


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return the byte length of each token, indexed by id.

    Returns None unless the tokenizer is a standard byte-level BPE that preserves every input byte.
    """
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    vocabulary = tokenizer.get_vocab()
    if not (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not (model.continuing_subword_prefix or model.end_of_word_suffix)
        and vocabulary.keys() >= set(ByteLevel.alphabet())
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    ):
        return None
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return lengths
