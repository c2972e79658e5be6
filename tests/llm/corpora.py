"""Small synthetic corpora and shared test helpers."""

import random
import zlib
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally and that may also appear in the input.
CONFLICTING_COLUMNS = (
    "row suspect keeper kept size key end draw shard score predicted lang_pred label training "
    "words texts ids token host path rule verdict vector point copies component bucket count _node"
).split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "One",
    "  two   words \n",
    "It's 2024; we'll pay 1,000.50 €!\r\n\r\n\tDon'T   stop",
    "no\u00a0break \u00a0 space\u2003 \u3000 é \x85 end\x1c \x1f!",
    "İstanbul ÄÖÜ straße 中文 文本 🙂 👩‍💻 \x00 nul",
    "<|endoftext|> is only text here",
    "1234 5678 --- ???",
)

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]


def words(
    rng: random.Random, count: int, syllables: Sequence[str] = _SYLLABLES
) -> list[str]:
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(
    rng: random.Random, count: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=count)
    return "".join(map(str.__add__, words(rng, count, syllables), separators)).strip()


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str, parts: int = 3
) -> DataFrame:
    """Build a DataFrame with ``parts`` partitions and extra columns to expose name collisions."""
    rows, names = list(rows), [field.split()[0] for field in schema.split(", ")]
    table = pa.table({name: [row[i] for row in rows] for i, name in enumerate(names)})
    extra_columns = [
        F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS if name not in names
    ]
    return (
        spark.createDataFrame(table, schema)
        .select("*", *extra_columns)
        .repartition(parts)
    )


def documents(spark: SparkSession, rows: Iterable[tuple], parts: int = 3) -> DataFrame:
    return make_df(spark, rows, "doc_id long, text string", parts)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def in_fold(doc_id: int, n_folds: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % n_folds == 2


def row_counts(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
