"""Score texts with a hierarchical Pitman-Yor bigram model (Teh, 2006) fitted on the same corpus.

In the Chinese restaurant process representation, each context word has a restaurant whose customers
are the tokens that follow it. Each table adds one customer to a shared parent restaurant, whose
base distribution is uniform over the training vocabulary plus one unknown word. A blocked Gibbs
sampler alternates between two steps:

* cells sample table counts for their bigrams, given the per-word auxiliary variables;
* shards aggregate table counts by word, then sample parent table counts and auxiliary variables.

A singleton bigram always has one table, so only repeated bigrams are resampled. A token's
probability is its mean predictive probability over the sweeps after burn-in. All words and bigrams
are stored in the shared folder without pruning. See ``bigram_corpus`` for the data layout and
``seating`` for the sampling routines.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revisit.llm import texts
from revisit.llm.arrays import groups
from revisit.llm.bigram_corpus import BigramCorpus, Block, Cell, Grid
from revisit.llm.parcels import (
    Inbox,
    Message,
    MessageStore,
    dispatch_messages,
    group_by_receiver,
)
from revisit.llm.seating import draw_tables
from revisit.llm.staging import materialized

BLOCK_BYTES = 7 * 1024 * 1024

_SIDES = ("context", "dish")
_SCORES_SCHEMA = "doc_id long, training boolean, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class Restaurant:
    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "the discount must lie in (0, 1) and the strength must be positive"
            )

    def new_table_weight(self, tables: np.ndarray) -> np.ndarray:
        return self.strength + self.discount * tables

    def draw_rate(self, tables: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Sample each restaurant's auxiliary Gamma variable given its table count."""
        return rng.gamma(self.strength / self.discount + tables)


@dataclass(frozen=True)
class Sampler:
    """Gibbs sampler settings: priors for both levels, burn-in length and number of samples."""

    context: Restaurant = Restaurant(discount=0.8, strength=50.0)
    parent: Restaurant = Restaurant(discount=0.7, strength=1000.0)
    burn_in: int = 3
    samples: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.burn_in < 0 or self.samples < 1:
            raise ValueError("at least one sweep must be averaged")

    def random(self, sweep: int, step: int, address: int = 0) -> np.random.Generator:
        """Return a deterministically seeded generator so task retries draw the same values."""
        return np.random.default_rng([self.seed, sweep, step, address])


@materialized
def score_texts(
    documents: DataFrame,
    training: Column,
    sampler: Sampler = Sampler(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Fit on the rows where ``training`` is true, then score all ``documents`` (doc_id, text).

    Tokens are ASCII-lowercased words plus an end token. Returns one row per input row: ``doc_id``,
    ``training``, ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``train_tokens``, ``base_score``
    (log10 probability under an add-one smoothed unigram model), ``score`` (log10 probability under
    the bigram model) and ``perplexity``. Memory per task is about 30 times a block's text size.
    Block size is ``block_bytes``, but above 50 GB it grows with the square root of the corpus size,
    reaching 320 MB at 100 TB.

    Null or empty texts consist of the end token only, and long texts are not truncated. Duplicate
    rows and rows with a null id are included in training and scoring. With no training rows, every
    word is out of vocabulary and both scores are 0. Results do not depend on input partitioning.
    Empty input produces an empty DataFrame.
    """
    is_training = F.coalesce(training, F.lit(False)).alias("training")
    df = documents.select(texts.doc_id(), texts.text_bytes(), is_training)
    if df.isEmpty():
        scores = df.sparkSession.createDataFrame([], _SCORES_SCHEMA)
        n_tokens = 0
    else:
        corpus = BigramCorpus.of(df, block_bytes)
        scores = _scores(corpus, sampler, *_run_sampler(corpus, sampler))
        n_tokens = corpus.n_tokens
    return scores.select(
        "doc_id",
        "training",
        "n_tokens",
        "n_known",
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


@dataclass(frozen=True)
class _SweepState:
    """State shared by all tasks in a Gibbs sweep. Sweep 0 only initializes the table counts."""

    sampler: Sampler
    grid: Grid
    base: float
    number: int
    parent_customers: int
    parent_tables: int

    def open_cell(self, inbox: Inbox) -> Iterator[Message]:
        cell = Cell(inbox)
        singleton = cell.counts == 1
        repeated = cell.counts > 1
        yield from self._tallies(
            "fixed", inbox.address, cell.keys[singleton], cell.counts[singleton]
        )
        keys = cell.keys[repeated]
        customers = cell.counts[repeated]
        tables = np.ceil(customers**self.sampler.context.discount).astype(np.int64)
        yield from self._seated(
            inbox.address, keys, customers, tables, np.zeros_like(tables)
        )

    def seat_cell(self, inbox: Inbox) -> Iterator[Message]:
        key_deltas, customers, table_sums = inbox.own("seating")
        keys = np.cumsum(key_deltas)
        factors = []
        for side, word_ids in zip(_SIDES, self.grid.bigrams(inbox.address, keys)):
            unique_ids, inverse = np.unique(word_ids, return_inverse=True)
            (draws,) = inbox.answers(
                f"{side}_draws", self.grid.narrow(unique_ids % self.grid.shards)
            )
            factors.append(draws[inverse].astype(float))
        parent = self.sampler.parent
        base_weight = parent.new_table_weight(self.parent_tables) * self.base
        rates = (
            factors[0]
            * (factors[1] + base_weight)
            / (parent.strength + self.parent_customers)
        )
        rng = self.sampler.random(self.number, 0, inbox.address)
        tables = draw_tables(customers, rates, self.sampler.context.discount, rng)
        yield from self._seated(inbox.address, keys, customers, tables, table_sums)

    def open_shard(self, inbox: Inbox) -> Iterator[Message]:
        (counts,) = inbox.own("word_counts")
        fixed = np.array(
            [_sum_messages(inbox, f"fixed_{side}", len(counts)) for side in _SIDES]
        )
        yield from self._seat_parent(
            inbox, fixed, np.zeros((0, 3, len(counts)), np.int64)
        )

    def seat_shard(self, inbox: Inbox) -> Iterator[Message]:
        yield from self._seat_parent(inbox, *inbox.own("parent"))

    def _seat_parent(
        self, inbox: Inbox, fixed: np.ndarray, trace: np.ndarray
    ) -> Iterator[Message]:
        """Resample a shard's parent table counts and auxiliary variables.

        ``trace`` holds context table, parent customer and parent table counts per sample and word.
        """
        sampler, shard_id = self.sampler, inbox.address
        resampled = [
            _sum_messages(inbox, f"moving_{side}", fixed.shape[1]) for side in _SIDES
        ]
        context_tables, customers = fixed + resampled
        rate = sampler.parent.draw_rate(
            self.parent_tables, sampler.random(self.number, 1)
        )
        rng = sampler.random(self.number, 2, shard_id)
        tables = draw_tables(customers, rate * self.base, sampler.parent.discount, rng)
        if self.number > sampler.burn_in:
            trace = np.concatenate([trace, [[context_tables, customers, tables]]])
        yield "parent", shard_id, [fixed, trace]
        yield "parent_totals", shard_id, [np.array([customers.sum(), tables.sum()])]

        context_rates = sampler.context.draw_rate(context_tables, rng)
        dish_weights = rng.gamma(customers - sampler.parent.discount * tables)
        for side, draws in zip(_SIDES, (context_rates, dish_weights)):
            for cell_id, (deltas, _) in inbox.each(f"moving_{side}"):
                yield f"{side}_draws", cell_id, [
                    draws[np.cumsum(deltas)].astype(np.float32)
                ]

    def _seated(
        self,
        cell_id: int,
        keys: np.ndarray,
        counts: np.ndarray,
        tables: np.ndarray,
        sums: np.ndarray,
    ) -> Iterator[Message]:
        """Emit a cell's updated state. ``sums`` accumulates table counts after burn-in."""
        if len(keys):
            sums = sums + tables * (self.number > self.sampler.burn_in)
            yield "seating", cell_id, [np.diff(keys, prepend=0), counts, sums]
            yield from self._tallies("moving", cell_id, keys, tables)

    def _tallies(
        self, kind: str, cell_id: int, keys: np.ndarray, tables: np.ndarray
    ) -> Iterator[Message]:
        """Sum table counts by context word and by next word (dish), and send them to the shards."""
        for side, word_ids in zip(_SIDES, self.grid.bigrams(cell_id, keys)):
            unique_ids, inverse = np.unique(word_ids, return_inverse=True)
            sums = np.bincount(inverse, tables).astype(np.int64)
            local_ids, shard_ids = np.divmod(unique_ids, self.grid.shards)
            for shard_id, idx in groups(self.grid.narrow(shard_ids)):
                yield f"{kind}_{side}", shard_id, [
                    np.diff(local_ids[idx], prepend=0),
                    sums[idx],
                ]


def _sum_messages(inbox: Inbox, kind: str, n_words: int) -> np.ndarray:
    totals = np.zeros(n_words, np.int64)
    for _, (deltas, sums) in inbox.each(kind):
        totals[np.cumsum(deltas)] += sums
    return totals


def _run_sampler(
    corpus: BigramCorpus, sampler: Sampler
) -> tuple[MessageStore, MessageStore, np.ndarray]:
    """Run the Gibbs sampler and return the cell state, shard state and parent totals per sample."""
    make_sweep = partial(_SweepState, sampler, corpus.grid, 1 / (corpus.n_types + 1))
    count_kinds = [f"{kind}_{side}" for kind in ("fixed", "moving") for side in _SIDES]
    draw_kinds = [f"{side}_draws" for side in _SIDES]

    sweep = make_sweep(0, corpus.n_tokens, corpus.n_types)
    cells = MessageStore.of(
        dispatch_messages(sweep.open_cell, corpus.bigrams.only("bigrams"))
    )
    word_counts = corpus.words.only("word_counts")
    shards = MessageStore.of(
        dispatch_messages(sweep.open_shard, word_counts, cells.only(*count_kinds))
    )
    totals = [shards.total("parent_totals")]
    for iteration in range(1, sampler.burn_in + sampler.samples + 1):
        sweep = make_sweep(iteration, *totals[-1].tolist())
        previous_stores = (cells, shards)
        cells = MessageStore.of(
            dispatch_messages(
                sweep.seat_cell, cells.only("seating"), shards.only(*draw_kinds)
            )
        )
        shards = MessageStore.of(
            dispatch_messages(
                sweep.seat_shard, shards.only("parent"), cells.only(*count_kinds)
            )
        )
        totals.append(shards.total("parent_totals"))
        for store in previous_stores:
            store.folder.remove()
    return cells, shards, np.array(totals[-sampler.samples :])


def _scores(
    corpus: BigramCorpus,
    sampler: Sampler,
    cells: MessageStore,
    shards: MessageStore,
    totals: np.ndarray,
) -> DataFrame:
    """Send each block the sampled counts for its words and bigrams, then score its documents."""
    grid = corpus.grid
    n_tokens = corpus.n_tokens
    n_types = corpus.n_types
    context, parent = sampler.context, sampler.parent

    def score_block(messages: pa.Table) -> pa.Table:
        inbox = Inbox(messages)
        block = Block(inbox, grid)
        counts, *trace = inbox.answers("word_seats", block.shard_of)
        customers, table_sums = inbox.answers("bigram_seats", block.cell_of)
        weights = customers - context.discount * table_sums / sampler.samples
        for sample, (total_customers, total_tables) in zip(batched(trace, 3), totals):
            context_tables, dish_customers, dish_tables = sample
            base_weight = parent.new_table_weight(total_tables) / (n_types + 1)
            parent_probs = dish_customers - parent.discount * dish_tables + base_weight
            parent_probs /= (parent.strength + total_customers) * sampler.samples
            backoff_weights = context.new_table_weight(context_tables)
            weights += backoff_weights[block.contexts] * parent_probs[block.words]
        log_probs = np.log10(weights / (context.strength + counts[block.contexts]))
        base_log_probs = np.log10((counts + 1) / (n_tokens + n_types + 1))
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "training": block.training,
                "n_tokens": block.lengths,
                "n_known": block.per_document(np.minimum(counts, 1)[block.tokens]),
                "base_score": block.per_document(base_log_probs[block.tokens]),
                "score": block.per_document(log_probs[block.bigram_of]),
            }
        )

    word_inputs = (
        corpus.words.returned("word_numbers"),
        corpus.words.only("word_counts"),
    )
    word_stats = MessageStore.of(
        dispatch_messages(_emit_word_seats, *word_inputs, shards.only("parent"))
    )
    bigram_inputs = (corpus.bigrams.only("bigrams"), cells.only("seating"))
    bigram_stats = MessageStore.of(
        dispatch_messages(partial(_emit_bigram_seats, sampler.samples), *bigram_inputs)
    )
    corpus.bigrams.folder.remove()
    blocks = (corpus.blocks.only("text"), corpus.words.only("word_numbers"))
    return group_by_receiver(*blocks, word_stats.rows, bigram_stats.rows).applyInArrow(
        score_block, _SCORES_SCHEMA
    )


def _emit_word_seats(inbox: Inbox) -> Iterator[Message]:
    (counts,), (_, trace) = inbox.own("word_counts"), inbox.own("parent")
    columns = [counts, *trace.reshape(-1, len(counts))]
    for block_id, (local_ids,) in inbox.each("word_numbers"):
        yield "word_seats", block_id, [column[local_ids] for column in columns]


def _emit_bigram_seats(samples: int, inbox: Inbox) -> Iterator[Message]:
    cell = Cell(inbox)
    table_sums = cell.counts * samples
    for _, (_, _, sums) in inbox.each("seating"):
        table_sums[cell.counts > 1] = sums
    for block_id, indices in cell.mentions():
        yield "bigram_seats", block_id, [cell.counts[indices], table_sums[indices]]
