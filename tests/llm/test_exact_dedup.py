import hashlib
import random
from collections import Counter

import duckdb
import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from revisit.llm import exact_dedup, golomb, queries
from revisit.llm.exact_dedup import drop_exact_duplicates, find_copies
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, row_counts, documents, random_text

LONG_TEXT = random_text(random.Random(0), 200_000)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS[3:6],
    LONG_TEXT,
    LONG_TEXT,
    f"{LONG_TEXT}.",
    *["hot"] * 150,
    *map(str, range(300)),
]


@given(st.lists(st.integers(0, 2**62), min_size=1).map(sorted))
def test_golomb_encoding_round_trips(values):
    assert (
        golomb.decode(golomb.encode(np.array(values)), len(values)).tolist() == values
    )


def test_golomb_encoded_size_is_close_to_gap_entropy():
    values = np.unique(np.random.default_rng(0).integers(0, 10_000 * 1024, 10_000))
    assert 8 * len(golomb.encode(values)) / len(values) < 11.7


@pytest.mark.parametrize("false_alarm_rate", [exact_dedup.FALSE_POSITIVE_RATE, 1])
def test_duplicate_groups_are_exact_despite_hash_collisions(
    spark, any_limits, false_alarm_rate
):
    texts = [text or "" for text in TEXTS]
    max_ids = {text: doc_id for doc_id, text in enumerate(texts)}
    counts = Counter(texts)
    digests = {text: hashlib.sha256(text.encode()).hexdigest() for text in counts}
    result_df = find_copies(
        documents(spark, enumerate(TEXTS), parts=5), false_alarm_rate
    )
    assert sorted(result_df.collect()) == [
        (doc_id, max_ids[text], counts[text], max_ids[text] == doc_id, digests[text])
        for doc_id, text in enumerate(texts)
    ]


def test_few_unique_texts_are_flagged_as_candidates(spark):
    df = spark.range(20_000, numPartitions=4).selectExpr(
        "binary(string(id % 19900)) AS text"
    )
    flagged_df = exact_dedup._with_candidate_flag(df, exact_dedup.FALSE_POSITIVE_RATE)
    assert 200 <= flagged_df.filter("suspect").count() < 260


def test_keeps_one_row_per_group_and_ranks_null_ids_lowest(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b")]
    assert row_counts(
        find_copies(documents(spark, rows, parts=8)).drop("text_sha256")
    ) == {
        (1, 1, 3, True): 1,
        (1, 1, 3, False): 1,
        (None, 1, 3, False): 1,
        (None, None, 2, True): 1,
        (None, None, 2, False): 1,
    }


def test_deduplication_preserves_all_columns(spark):
    rows = [(1, ""), (2, None), (3, "a"), (3, "a"), (None, "a"), (4, "é"), (None, "b")]
    input_df = documents(spark, rows)
    deduped_df = drop_exact_duplicates(input_df)
    assert deduped_df.dtypes == input_df.dtypes
    assert row_counts(deduped_df) == row_counts(
        documents(spark, [(2, None), (3, "a"), (4, "é"), (None, "b")])
    )


def test_empty_input_returns_no_rows(spark):
    assert find_copies(documents(spark, [])).collect() == []
    assert drop_exact_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, folders):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folders['larger']}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.EXACT_DUPLICATES_SQL).to_arrow_table()
    assert_same_rows(queries.exact_copies(spark, folders["larger"]), expected)
