import hashlib
import random
import re
from collections import Counter

import hypothesis
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revisit import settings
from revisit.llm import bpe, chunks, queries
from revisit.llm.chunks import SPLIT_PATTERN
from revisit.llm.ranks import MergeRanks
from tests.compare import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_table_rows,
    words,
)

RANKS = MergeRanks.load(queries.resolve_vocabulary_path("byte_bpe_50k.tiktoken"))


def reference_encoding(
    ranks: MergeRanks = RANKS, pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks.ids, special_tokens={}
    )


REFERENCE_ENCODING = reference_encoding()


def assert_round_trip(
    spark, rows: list[tuple], ranks: MergeRanks, pattern: str
) -> None:
    encoded_df = bpe.encode(documents(spark, rows), ranks, pattern)
    actual = encoded_df.select(
        "*", bpe.decode_ids(F.col("ids"), ranks).alias("bytes")
    ).collect()
    encode = reference_encoding(ranks, pattern).encode_ordinary
    assert Counter(
        (row.doc_id, tuple(row.ids), bytes(row.bytes)) for row in actual
    ) == Counter(
        (doc_id, tuple(encode(text or "")), (text or "").encode())
        for doc_id, text in rows
    )


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(spark):
    rng = random.Random(0)
    # Synthetic inputs: random character sequences and very long words.
    fuzz_texts = [
        "".join(rng.choices(" \n\t\u00a0\u2029é'stla1.中", k=30)) for _ in range(300)
    ]
    long_words = ["a" * 20_001, " " * 5000 + "x", "".join(words(rng, 3000)), "=" * 199]
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *fuzz_texts, *long_words, random_text(rng, 60_000)]
        )
    )
    assert_round_trip(spark, [*rows, *rows[:6], (None, "no id")], RANKS, SPLIT_PATTERN)


@pytest.mark.parametrize("memo_bytes", [3000, 10**9])
def test_round_trip_across_blocks_with_small_and_large_word_cache(
    spark, monkeypatch, memo_bytes
):
    monkeypatch.setattr(bpe, "_BLOCK_BYTES", 500)
    monkeypatch.setattr(chunks, "_MEMO_BYTES", memo_bytes)
    rng = random.Random(1)
    texts = [random_text(rng, 20, ["th", "er", "é"]) for _ in range(300)] + [""] * 100
    assert_round_trip(spark, list(enumerate(texts)), RANKS, SPLIT_PATTERN)


def test_two_pass_encoding_matches_tiktoken_with_small_file_splits(spark):
    rng = random.Random(2)
    texts = [*EDGE_CASE_TEXTS, *(random_text(rng, 30) for _ in range(300))]
    small_split_conf = {
        "parquet.block.size": 2000,
        "spark.sql.files.maxPartitionBytes": 20_000,
    }
    with settings.overridden(spark, small_split_conf):
        encoded_df = bpe.encode_in_two_passes(documents(spark, enumerate(texts)), RANKS)
    expected = (REFERENCE_ENCODING.encode_ordinary(text or "") for text in texts)
    assert dict(encoded_df.collect()) == dict(enumerate(expected))


def test_supports_custom_vocabulary_and_pattern(spark):
    merges = {b"aa": 300, b"a ": 301, b"aaa ": 303}
    ranks = MergeRanks({bytes([byte]): byte for byte in range(256)} | merges)
    assert_round_trip(spark, [(1, "aaaaa aaa a\naa é"), (2, None)], ranks, r"[^\n]+|\n")


def test_every_vocabulary_token_is_reachable_by_merges():
    assert all(RANKS.cut(token) == [token] for token in RANKS.ids)


@hypothesis.settings(deadline=None)
@given(st.text("abet", min_size=1, max_size=300))
def test_long_word_is_split_at_token_boundaries(word):
    assert [
        RANKS.ids[token] for token in RANKS.cut(word.encode())
    ] == REFERENCE_ENCODING.encode_ordinary(word)


def test_decoding_unknown_id_raises(spark):
    ranks = MergeRanks({bytes([byte]): byte for byte in range(256)})
    with pytest.raises(Exception, match="no token has the id 256"):
        spark.range(1).select(
            bpe.decode_ids(F.lit([65, 256]), ranks).alias("bytes")
        ).collect()


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        MergeRanks({b"a": 0})


def test_empty_input_returns_no_rows(spark):
    assert queries.compute_bpe_digests(documents(spark, [])).collect() == []


def test_query_matches_tiktoken_without_shuffle_or_json_parsing(spark, folders):
    expected = []
    for row in read_table_rows(folders["sample"], "documents"):
        ids = REFERENCE_ENCODING.encode_ordinary(row["text"])
        texts = " ".join(map(str, ids)), row["text"]
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected.append((row["doc_id"], len(ids), *digests))
    result_df = queries.bpe_round_trip(spark, folders["sample"])
    assert sorted(result_df.collect()) == sorted(expected)
    assert not re.search(r"\(\d+\) Exchange|from_json\(", get_physical_plan(result_df))
