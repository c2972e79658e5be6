import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from revisit.llm import queries
from revisit.llm.perfect_hash import PerfectHash
from revisit.llm.queries import resolve_vocabulary_path
from revisit.llm.token_encoder import TokenEncoder
from revisit.llm.token_store import TokenStore
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    random_text,
    read_table_rows,
)

BYTE_BPE_FILE = resolve_vocabulary_path("byte_bpe_50k.json")
TEXTS = [
    *EDGE_CASE_TEXTS,
    random_text(random.Random(0), 40_000),
    *(f"text {n}" for n in range(80)),
]
ROWS = [(7 * n - 50, text) for n, text in enumerate(TEXTS)] + [
    (2**62, "a"),
    (2**62, "b"),
] * 2


def reference_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def expected(rows: list[tuple]) -> list[tuple]:
    tokenizer = reference_tokenizer(BYTE_BPE_FILE)
    offset = 0
    records = []
    for doc_id, text in sorted((doc_id, text or "") for doc_id, text in rows):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        records.append((doc_id, offset, ids))
        offset += len(ids)
    return records


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    df = documents(spark, [*ROWS[::-1], (None, "no key")])
    return TokenStore.write(
        df, tmp_path_factory.mktemp("store").as_uri(), BYTE_BPE_FILE, end_id=2
    )


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    path = resolve_vocabulary_path(request.param)
    return TokenEncoder(Path(path).read_text(encoding="utf-8"), 2), reference_tokenizer(
        path
    )


@given(st.sets(st.integers(0, 2**64 - 1)))
def test_perfect_hash_maps_each_key_to_unique_slot(keys):
    keys = np.array(list(keys), np.uint64)
    assert sorted(PerfectHash.build(keys).slots(keys)) == list(range(len(keys)))


def test_perfect_hash_uses_few_bits_per_key():
    assert (
        PerfectHash.build(np.arange(100_000, dtype=np.uint64)).words.nbytes * 8
        < 350_000
    )


@settings(deadline=None)
@given(
    st.lists(st.text(" \n\t\u00a0\u2028\x1cé'sa1.") | st.text(), min_size=1, max_size=5)
)
def test_chunked_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    expected_ids = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected_ids


def test_read_returns_all_documents_with_offsets_in_key_order(store):
    assert sorted(store.read().collect()) == expected(ROWS)


def test_shard_payload_contains_only_token_ids(store):
    shard_paths = sorted(Path.from_uri(store.folder).glob("shards/*.ids"))
    assert len(shard_paths) > 1
    payload = np.concatenate([np.fromfile(path, "<u2") for path in shard_paths])
    assert payload.tolist() == [token for _, _, ids in expected(ROWS) for token in ids]


def test_lookup_returns_matching_documents_and_ignores_unknown_keys(spark, store):
    keys = [*range(-60, 40), 6, None, 2**62, 2**62 + 1]
    result_df = store.fetch(make_df(spark, zip(keys), "doc_id long"))
    assert sorted(result_df.collect()) == [
        row for row in expected(ROWS) if row[0] in keys
    ]
    assert store.get(2**62) == [[64, 2], [64, 2], [65, 2], [65, 2]]
    assert store.get(1) == []


def test_write_ignores_orphaned_files_and_rejects_overwrite(spark, tmp_path):
    (tmp_path / "shards").mkdir()
    # Simulate a partial shard left by a failed task attempt.
    (tmp_path / "shards" / "000000-lost.ids").write_bytes(b"half")
    df = documents(spark, [(1, "a")])
    assert TokenStore.write(df, str(tmp_path), BYTE_BPE_FILE, 70_000).get(1) == [
        [64, 70_000]
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        TokenStore.write(df, str(tmp_path), BYTE_BPE_FILE, 2)


def test_empty_input_creates_empty_store(spark, tmp_path):
    empty_store = TokenStore.write(
        documents(spark, []), str(tmp_path), BYTE_BPE_FILE, 2
    )
    assert (
        empty_store.read().collect()
        == empty_store.fetch(documents(spark, ROWS)).collect()
        == []
    )
    assert empty_store.get(1) == []


def test_query_matches_reference_tokenizer(spark, folders):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(folders["sample"], "documents")
    ]
    assert sorted(queries.stored_token_ids(spark, folders["sample"]).collect()) == [
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, offset, ids in expected(rows)
    ]
