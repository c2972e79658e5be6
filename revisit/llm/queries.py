"""Queries that run each operator with production settings on a full table in ``data_dir``."""

import os
import zlib
from collections.abc import Sequence
from itertools import cycle, islice
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisit.llm import bpe, texts
from revisit.llm.embedding_dedup import find_near_vectors
from revisit.llm.exact_dedup import find_copies
from revisit.llm.language import fit_language_model, with_language
from revisit.llm.minhash import find_near_copies
from revisit.llm.mixing import MixConfig, Source, plan_mix
from revisit.llm.pitman_yor import score_texts
from revisit.llm.quality import QualityModel, fit_quality_model, with_quality
from revisit.llm.ranks import MergeRanks
from revisit.llm.token_store import TokenStore
from revisit.llm.url_filter import ALLOW, BLOCK, RULE_COLUMNS, judge_urls
from revisit.sources import scratch
from revisit.sources.local import create_local_df

# Equivalent DuckDB SQL for ``exact_copies`` and ``url_verdicts``.
EXACT_DUPLICATES_SQL = Path(__file__).with_name("exact_copies.sql").read_text()
URL_VERDICTS_SQL = Path(__file__).with_name("url_verdicts.sql").read_text()

EOS_TOKEN_ID = 2

URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def _cycle_source_weights(sources: Sequence[Source]) -> list[int]:
    return list(islice(cycle((5, 2, 1)), len(sources)))


MIX_CONFIG = MixConfig(_cycle_source_weights, budget=1.5, max_repeats=2)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, in which the largest id is the one to keep."""
    return find_copies(table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, prediction and whether its label was held out."""
    documents = table(spark, data_dir, "documents")
    scored_df = with_quality(
        documents, train_quality_model(documents, table(spark, data_dir, "labels"))
    )
    return scored_df.select(
        "doc_id", texts.in_fold(2, 4).alias("held_out"), "score", "predicted"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability and perplexity, training on 6/7 of the corpus."""
    scored_df = score_texts(
        table(spark, data_dir, "documents"), training=~texts.in_fold(2, 7)
    )
    flagged_df = scored_df.withColumn("training", ~F.col("training"))
    return flagged_df.withColumnRenamed("training", "held_out")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip documents through a token store and return offsets, token counts and checksums."""

    @F.arrow_udf("long")
    def compute_checksum(token_ids: pa.Array) -> pa.Array:
        checksums = [
            zlib.crc32(row.values.to_numpy().astype("<u4")) for row in token_ids
        ]
        return pa.array(checksums, pa.int64())

    documents = table(spark, data_dir, "documents")
    store_uri = scratch.new_folder(spark).uri
    store = TokenStore.write(
        documents, store_uri, resolve_vocabulary_path("byte_bpe_50k.json"), EOS_TOKEN_ID
    )
    return store.read().select(
        "doc_id",
        "start",
        F.size("ids").cast("long").alias("n_tokens"),
        compute_checksum("ids").alias("ids_crc32"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's BPE token ids and decoded bytes."""
    ranks = load_bpe_ranks()
    return _with_digests(
        bpe.encode(table(spark, data_dir, "documents"), ranks), ranks
    ).drop("ids")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, in which the smallest id is the one to keep."""
    return find_near_copies(table(spark, data_dir, "documents"))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches at cosine similarity >= 0.9 and its near-duplicate group."""
    return find_near_vectors(table(spark, data_dir, "embeddings"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the longest matching ``URL_RULES`` entry to each page. Unmatched pages are allowed."""
    rules = create_local_df(
        spark, (dict(zip(RULE_COLUMNS, rule)) for rule in URL_RULES), RULE_COLUMNS
    )
    return judge_urls(table(spark, data_dir, "pages"), rules)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the ``MIX_CONFIG`` data mix."""
    return plan_mix(table(spark, data_dir, "documents"), MIX_CONFIG)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    documents = table(spark, data_dir, "documents")
    is_held_out = texts.in_fold(2, 4)
    predictions = with_language(
        documents, fit_language_model(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def resolve_vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def train_quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the quality classifier, holding out 25% of the labels for evaluation."""
    return fit_quality_model(documents, labels.filter(~texts.in_fold(2, 4)))


def load_bpe_ranks() -> MergeRanks:
    return MergeRanks.load(resolve_vocabulary_path("byte_bpe_50k.tiktoken"))


def compute_bpe_digests(documents: DataFrame) -> DataFrame:
    """Return each document's token ``ids`` and digests.

    Uses two-pass encoding to leave resources available for other stages.
    """
    ranks = load_bpe_ranks()
    return _with_digests(bpe.encode_in_two_passes(documents, ranks), ranks)


def _with_digests(encoded_df: DataFrame, ranks: MergeRanks) -> DataFrame:
    """Add the token count and SHA-256 digests of the token ids and decoded bytes."""
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(bpe.decode_ids(F.col("ids"), ranks), 256).alias("decoded_sha256"),
        "ids",
    )
