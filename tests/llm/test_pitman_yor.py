import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from revisit.llm import queries
from revisit.llm.parcels import pack, unpack
from revisit.llm.pitman_yor import Restaurant, Sampler, score_texts
from revisit.llm.seating import draw_tables, log_stirling
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    row_counts,
    documents,
    in_fold,
    random_text,
    read_table_rows,
)

END_TOKEN = b""
FAST_SAMPLER = Sampler(burn_in=0, samples=1)


def training_filter() -> Column:
    return F.col("doc_id") >= 0


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), END_TOKEN]


def assert_counts_are_exact(
    rows: list, texts: dict, train_texts: list[str | None]
) -> None:
    counts = Counter(token for text in train_texts for token in tokens(text))
    smoothed_total = counts.total() + len(counts) + 1
    for row in rows:
        freqs = [counts[token] for token in tokens(texts[row.doc_id])]
        assert (row.n_tokens, row.n_known) == (len(freqs), np.count_nonzero(freqs))
        assert row.train_tokens == smoothed_total - len(counts) - 1
        assert row.base_score == pytest.approx(
            np.log10((np.array(freqs) + 1) / smoothed_total).sum()
        )
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))


class ReferenceSampler:
    """Chinese restaurant Gibbs sampler that reseats one customer at a time at explicit tables."""

    def __init__(self, sampler: Sampler, vocab_size: int) -> None:
        self.sampler = sampler
        self.base = 1 / (vocab_size + 1)
        self.draw = random.Random(0)
        self.tables = defaultdict(list)
        self.n_customers = Counter()
        self.n_tables = Counter()

    def weights(self, context: bytes | None, word: bytes) -> list[float]:
        """Return weights for the word's tables, then a new table. Context None is the parent."""
        prior = self.sampler.parent if context is None else self.sampler.context
        backoff_prob = self.base if context is None else sum(self.weights(None, word))
        new = (prior.strength + prior.discount * self.n_tables[context]) * backoff_prob
        existing = [size - prior.discount for size in self.tables[context, word]]
        return [
            weight / (prior.strength + self.n_customers[context])
            for weight in (*existing, new)
        ]

    def seat(self, context: bytes | None, word: bytes) -> None:
        tables = self.tables[context, word]
        [table] = self.draw.choices(range(len(tables) + 1), self.weights(context, word))
        if table == len(tables):
            tables.append(0)
            self.n_tables[context] += 1
            if context is not None:
                self.seat(None, word)
        tables[table] += 1
        self.n_customers[context] += 1

    def unseat(self, context: bytes | None, word: bytes) -> None:
        tables = self.tables[context, word]
        [table] = self.draw.choices(range(len(tables)), tables)
        tables[table] -= 1
        self.n_customers[context] -= 1
        if not tables[table]:
            del tables[table]
            self.n_tables[context] -= 1
            if context is not None:
                self.unseat(None, word)


def test_array_serialization_round_trips():
    arrays = [
        np.array([-1, 2**62]),
        np.zeros((0, 3, 2)),
        np.float32([[0.1]]),
        np.ones(9, bool),
    ]
    for actual, expected in zip(unpack(pack(arrays)), arrays, strict=True):
        np.testing.assert_array_equal(actual, expected, strict=True)


@pytest.mark.parametrize("customers", [2, 7, 200, 201, 900])
@pytest.mark.parametrize("rate", [0.01, 3, 80, 5000])
def test_table_counts_are_sampled_from_conditional_distribution(customers, rate):
    table_counts = np.arange(customers + 1)
    log_weights = log_stirling(customers, 0.8)[customers] + table_counts * math.log(
        0.8 * rate
    )
    probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    samples = draw_tables(
        np.full(20_000, customers), rate, 0.8, np.random.default_rng(0)
    )
    assert 1 <= samples.min() <= samples.max() <= customers
    assert samples.mean() == pytest.approx(
        probs @ table_counts, rel=0.015 if customers <= 200 else 0.05
    )


def test_stirling_based_probabilities_sum_to_one():
    log_table_weights = np.concatenate(
        [[0], np.cumsum(np.log(2 + 0.6 * np.arange(30)))]
    )
    probs = np.exp(
        log_stirling(30, 0.6)[30] + log_table_weights - np.log(2 + np.arange(30)).sum()
    )
    assert probs.sum() == pytest.approx(1)


def test_scores_match_reference_sampler(spark):
    rng = random.Random(1)
    vocabulary = [f"w{n}" for n in range(60)]
    texts = {}
    for doc_id in range(-15, 120):
        chain = [rng.randrange(60)]
        for _ in range(25):
            use_previous = rng.random() < 0.4
            chain.append(
                chain[-1] * 7 % 60 if use_previous else int(60 * rng.random() ** 3)
            )
        texts[doc_id] = " ".join(vocabulary[word] for word in chain)
    bigrams = {
        doc_id: list(pairwise([END_TOKEN, *tokens(text)]))
        for doc_id, text in texts.items()
    }
    train_bigrams = [bigram for doc_id in range(120) for bigram in bigrams[doc_id]]
    sampler = Sampler(Restaurant(0.7, 2.0), Restaurant(0.5, 5.0))
    reference = ReferenceSampler(sampler, len({word for _, word in train_bigrams}))
    mean_probs = Counter()
    for sweep in range(40):
        for bigram in train_bigrams:
            if sweep:
                reference.unseat(*bigram)
            reference.seat(*bigram)
        for bigram in set().union(*bigrams.values()) if sweep >= 20 else ():
            mean_probs[bigram] += sum(reference.weights(*bigram)) / 20

    rows = score_texts(
        documents(spark, texts.items()), training_filter(), sampler, 1000
    ).collect()
    expected = [
        sum(math.log10(mean_probs[bigram]) for bigram in bigrams[row.doc_id])
        for row in rows
    ]
    # With only three samples, individual scores are noisy, but the errors must average out.
    errors = np.array([row.score for row in rows]) / expected - 1
    assert abs(errors.mean()) < 0.003 and errors.std() < 0.007


def test_edge_case_counts_are_exact_regardless_of_row_order_and_partitioning(spark):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                random_text(random.Random(2), 30_000),
                "hot pair " * 8000,
            ]
        )
    )
    texts |= {-1: "never seen", -2: None, None: "one more"}
    rows = [*texts.items(), (4, texts[4])]
    scored_df = score_texts(
        documents(spark, rows), training_filter(), FAST_SAMPLER, block_bytes=20_000
    )
    assert Counter(row.doc_id for row in scored_df.collect()) == Counter(
        n for n, _ in rows
    )
    train_texts = [text for doc_id, text in rows if doc_id is not None and doc_id >= 0]
    assert_counts_are_exact(scored_df.collect(), texts, train_texts)
    rescored_df = score_texts(
        documents(spark, rows[::-1], parts=1),
        training_filter(),
        FAST_SAMPLER,
        block_bytes=20_000,
    )
    assert row_counts(rescored_df) == row_counts(scored_df)


def test_all_words_are_out_of_vocabulary_without_training_rows(spark):
    scored_df = score_texts(
        documents(spark, [(-1, "a b"), (-2, None)]), training_filter(), FAST_SAMPLER
    )
    for row in scored_df.collect():
        assert (row.n_known, row.train_tokens, row.base_score) == (0, 0, 0)
        assert row.score == pytest.approx(0)


def test_empty_input_returns_no_rows(spark):
    assert score_texts(documents(spark, []), training_filter()).collect() == []


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, folders
):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table_rows(folders["larger"], "documents")
    }
    rows = queries.language_model_scores(spark, folders["larger"]).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: in_fold(n, 7) for n in texts
    }
    assert_counts_are_exact(
        rows, texts, [text for n, text in texts.items() if not in_fold(n, 7)]
    )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
