"""Convert raw documents to token ids: filter, deduplicate, mix and tokenize.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the
corpus tables. All stages but the last return rows of ``docs`` with the same schema.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from revisit.llm import queries
from revisit.llm.exact_dedup import drop_exact_duplicates
from revisit.llm.minhash import drop_near_duplicates
from revisit.llm.mixing import mix
from revisit.llm.quality import drop_low_quality
from revisit.sources import scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents rejected by a classifier trained on the ``labels`` table."""
    return drop_low_quality(
        docs, queries.train_quality_model(docs, queries.table(spark, sf_dir, "labels"))
    )


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match each source's target weight."""
    return mix(docs, queries.MIX_CONFIG)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids, with digests to verify that they decode to the original text."""
    return queries.compute_bpe_digests(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", dedup_exact),
    ("minhash_near_dedup", dedup_near),
    ("mix_sources", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each result as Parquet for the next stage."""
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.stage(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(description="Turn a corpus into token ids for training.")
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    options = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    with scratch.scope(spark):
        run(spark, options.tables).write.parquet(options.output)


if __name__ == "__main__":
    main()
