"""Mix sources to target weights by allocating fixed-size blocks of words.

The Sainte-Laguë method allocates the budget's blocks to sources, then each source's blocks to its
shards, so every shard has an integer quota before any document is sampled. Each shard treats its
documents, in seeded order, as a circular sequence of words and selects its quota of consecutive
blocks from a seeded offset. Wrapping past that offset repeats documents, and only the two
documents at the ends of the range can be partially selected.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revisit.llm import texts
from revisit.llm.apportionment import allocate_capped_shares, sainte_lague
from revisit.llm.staging import materialized
from revisit.operators.lookup import Lookup
from revisit.sources import scratch
from revisit.sources.local import create_local_df

# Limits the number of sources, since they are collected to the driver for allocation.
MAX_SOURCES = 1_000_000

# Reduce the block size until the smallest target has this many blocks, so no source rounds to zero.
_MIN_BLOCKS = 200
_PLAN_SCHEMA = {
    "key": "string",
    "source_size": "bigint",
    "target": "double",
    "blocks": "bigint",
    "shards": "bigint",
}

Source = str | None


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    ``weights`` is either a mapping from source to weight (missing sources get 0), or a function
    that takes all sources, in code point order with null last, and returns their weights.
    ``budget`` is the output word count as a multiple of the corpus word count. No source or
    document is sampled more than ``max_repeats`` times.
    """

    weights: Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]
    budget: float = 1.0
    max_repeats: int = 1
    block_words: int = 1024
    shard_words: int = 4_000_000
    seed: int = 0

    def weights_of(self, sources: Sequence[Source]) -> np.ndarray:
        if callable(self.weights):
            return np.array(self.weights(sources), float)
        return np.array([self.weights.get(source, 0) for source in sources], float)


@materialized
def plan_mix(documents: DataFrame, recipe: MixConfig) -> DataFrame:
    """Compute how much of each row of ``documents`` (doc_id, text, source) to sample.

    Returns one row per input row: ``doc_id``, ``size`` (word count), ``source_size``, the source's
    ``target``, ``taken`` (words sampled, including repeats), ``source`` and ``copies`` (how many
    times the middle word is sampled). A source deviates from its target by at most about one block
    per shard.

    Null texts have no words and are never sampled; a null source is treated like any other source.
    Duplicate rows and rows with a null id count as separate documents. The result is independent
    of row order and partitioning. Empty input produces empty output.
    """
    sizes = scratch.stage(_with_size_and_source_key(documents))
    return _select_rows(sizes, sizes, recipe).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def mix(documents: DataFrame, recipe: MixConfig) -> DataFrame:
    """Return each row ``copies`` times (see ``plan_mix``), untruncated and with all columns."""
    sizes = scratch.stage(_with_size_and_source_key(documents))
    rows = _select_rows(
        _with_size_and_source_key(documents, F.struct("*").alias("row")), sizes, recipe
    )
    exploded_copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return rows.select("row", exploded_copies).select("row.*")


def _with_size_and_source_key(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Compute each row's word count and a non-null join ``key`` for its source."""
    source = F.col("source").cast("string")
    return documents.select(
        texts.doc_id(),
        source.alias("source"),
        F.coalesce(F.concat(F.lit(":"), source), F.lit("")).alias("key"),
        F.regexp_count(texts.text(), F.lit(texts.WORD)).cast("long").alias("size"),
        *extra_cols,
    )


def _select_rows(rows: DataFrame, sizes: DataFrame, recipe: MixConfig) -> DataFrame:
    """Add ``taken`` and ``copies`` to ``rows``. ``sizes`` is a staged copy without extra columns."""
    plan, block_size = _plan_sources(sizes, recipe)
    plan_lookup = Lookup.of(plan, ["key"])

    def assign_shards(df: DataFrame) -> DataFrame:
        hashed = df.withColumn("draw", F.xxhash64(F.lit(recipe.seed), "doc_id", "size"))
        with_plan = plan_lookup.attach(hashed, keys_from=sizes)
        return with_plan.withColumn("shard", F.pmod("draw", F.col("shards")))

    quotas = Lookup.of(_compute_shard_quotas(assign_shards(sizes)), ["key", "shard"])
    shard_window = Window.partitionBy("key", "shard").orderBy("draw", "doc_id", "size")
    end_offset = F.sum("size").over(
        shard_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_offsets = quotas.attach(assign_shards(rows), "left", skewed=False).withColumn(
        "end", end_offset
    )

    shard_size = F.greatest("words", F.lit(1))
    start = block_size * F.pmod(
        F.xxhash64(F.lit(recipe.seed), "key", "shard"), F.ceil(shard_size / block_size)
    )
    stop = start + F.least(
        F.col("quota") * block_size, F.col("words") * recipe.max_repeats
    )

    def count_sampled_words(offset: Column, length: Column) -> Column:
        """Count the words sampled from ``[offset, offset + length)``, including repeats."""

        def count_before(position: Column) -> Column:
            partial_pass = F.least(
                F.greatest(position % shard_size - offset, F.lit(0)), length
            )
            return F.floor(position / shard_size) * length + partial_pass

        return count_before(stop) - count_before(start)

    size = F.col("size")
    return with_offsets.withColumns(
        {
            "taken": count_sampled_words(F.col("end") - size, size),
            "copies": count_sampled_words(
                F.col("end") - F.ceil(size / 2), F.least(size, F.lit(1))
            ),
        }
    )


def _plan_sources(sizes: DataFrame, recipe: MixConfig) -> tuple[DataFrame, int]:
    """Return the per-source plan (target, block count, shard count) and the block size in words."""
    totals = sizes.groupBy("source", "key").agg(F.sum("size"), F.count("*"))
    source_stats = totals.orderBy(F.asc_nulls_last("source")).take(MAX_SOURCES + 1)
    if len(source_stats) > MAX_SOURCES:
        raise ValueError(f"a recipe can weigh at most {MAX_SOURCES} sources")
    n_words, n_rows = (
        np.array([row[field] for row in source_stats], np.int64) for field in (2, 3)
    )
    weights = recipe.weights_of([row.source for row in source_stats])
    targets = allocate_capped_shares(
        recipe.budget * n_words.sum(), weights, recipe.max_repeats * n_words
    )
    max_block_size = targets[targets > 0].min(initial=np.inf) / _MIN_BLOCKS
    block_size = int(np.clip(max_block_size, 1, recipe.block_words))
    n_blocks = sainte_lague(targets, round(targets.sum() / block_size))
    n_shards = -(-(n_words + n_rows) // recipe.shard_words)
    columns = ([row.key for row in source_stats], n_words, targets, n_blocks, n_shards)
    records = (dict(zip(_PLAN_SCHEMA, values)) for values in zip(*columns))
    return create_local_df(sizes.sparkSession, records, _PLAN_SCHEMA), block_size


def _compute_shard_quotas(sharded: DataFrame) -> DataFrame:
    """Compute each shard's word count (``words``) and its ``quota`` of the source's blocks."""

    def allocate_blocks(shards: pa.Table) -> pa.Table:
        shards = shards.sort_by("shard")
        quotas = sainte_lague(shards["words"].to_numpy(), shards["blocks"][0].as_py())
        return shards.drop_columns("blocks").append_column("quota", pa.array(quotas))

    shards = sharded.groupBy("key", "shard", "blocks").agg(F.sum("size").alias("words"))
    schema = "key string, shard long, words long, quota long"
    return shards.groupBy("key").applyInArrow(allocate_blocks, schema)
