"""Exact text deduplication that shuffles only a few bytes per unique text.

1. Each input partition sorts short fingerprints of its texts, range-partitions them, and sends
   each Golomb-coded range to the task that owns it.
2. The owner responds to each request with a bitmap of the fingerprints other partitions also sent.
3. The bitmaps return to the input partitions, and only the flagged rows are shuffled and compared
   byte by byte. A fingerprint collision adds a little shuffle traffic but never affects the result.

This is the duplicate detection algorithm of Sanders, Schlag and Müller (2013). The input is read
twice, so it must be deterministic.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revisit import settings
from revisit.llm import golomb, texts
from revisit.llm.arrays import groups, offsets, release_memory
from revisit.llm.partitions import StablePartitions
from revisit.llm.staging import SHUFFLE_CLEANUP, materialized, use_small_batches
from revisit.operators.lookup import Lookup
from revisit.sources import scratch

FALSE_POSITIVE_RATE = 1 / 1024

_FINGERPRINTS_PER_OWNER = 2_000_000
_REQUEST_SCHEMA = (
    "sender int, owner int, n_rows long, n_values long, code binary, bitmap binary"
)
_RESPONSE_SCHEMA = "sender int, owner int, bitmap binary"
_CANDIDATES_SCHEMA = "sender int, n_rows long, suspects binary"


@materialized
def find_copies(
    documents: DataFrame, false_alarm_rate: float = FALSE_POSITIVE_RATE
) -> DataFrame:
    """Group ``documents`` (doc_id, text) by their exact text.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's largest id),
    ``group_size``, ``kept`` and ``text_sha256``. ``false_alarm_rate`` is the false positive rate:
    the fraction of unique texts that are shuffled unnecessarily.

    Null text is treated as empty, and texts are compared in full regardless of length. Exactly one
    row per group is kept, even among identical rows; null ids sort lowest. Empty input produces
    empty output.
    """
    flagged = _with_candidate_flag(
        documents.select(texts.doc_id(), texts.text_bytes()), false_alarm_rate
    )
    staged = scratch.stage(
        flagged.select(
            "doc_id",
            "suspect",
            F.monotonically_increasing_id().alias("row"),
            F.sha2("text", 256).alias("text_sha256"),
            F.when(F.col("suspect"), F.col("text")).alias("text"),
        )
    )
    row_key = F.struct("doc_id", "row")
    candidates = staged.filter("suspect")
    text_groups = candidates.groupBy("text").agg(
        F.max(row_key).alias("keeper"), F.count("*").alias("group_size")
    )
    verified = Lookup.of(text_groups, ["text"]).attach(candidates)
    unique = staged.filter("NOT suspect").withColumns(
        {"keeper": row_key, "group_size": F.lit(1)}
    )
    return verified.unionByName(unique).select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("keeper.row") == F.col("row")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    documents: DataFrame, false_alarm_rate: float = FALSE_POSITIVE_RATE
) -> DataFrame:
    """Return the rows ``find_copies`` keeps, with all columns. Only candidate rows are shuffled."""
    # Shuffle the text only once, as bytes. The placeholder in the struct just preserves nulls.
    row_without_text = F.struct("*").withField("text", F.substring("text", 1, 0))
    rows = documents.select(texts.text_bytes(), row_without_text.alias("row"))
    flagged = _with_candidate_flag(rows, false_alarm_rate)
    canonical_row = F.max_by("row", F.struct("row.doc_id")).alias("row")
    verified = flagged.filter("suspect").groupBy("text").agg(canonical_row)
    deduplicated = flagged.filter("NOT suspect").drop("suspect").unionByName(verified)
    restored_row = F.col("row").withField(
        "text", F.concat("row.text", F.col("text").cast("string"))
    )
    return deduplicated.select(restored_row.alias("row")).select("row.*")


def _with_candidate_flag(rows: DataFrame, false_alarm_rate: float) -> DataFrame:
    """Add a ``suspect`` flag that is true for every duplicate ``text``, plus some false positives."""
    if not 0 < false_alarm_rate <= 1:
        raise ValueError("false_alarm_rate must lie in (0, 1]")
    spark = rows.sparkSession
    unflagged = rows.withColumn("suspect", F.lit(False))
    n_rows = rows.count()
    if n_rows == 0:
        return unflagged
    n_owners = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(n_rows / _FINGERPRINTS_PER_OWNER),
    )
    range_size = math.ceil(n_rows / false_alarm_rate / n_owners)

    # Zip the bitmaps onto the input partitions, since a join would shuffle every text.
    fingerprint = F.pmod(F.xxhash64("text"), F.lit(n_owners * range_size)).alias(
        "fingerprint"
    )
    source = StablePartitions(rows.select(fingerprint, "*"))
    use_small_batches(spark)
    return source.zip(_exchange_fingerprints(source, range_size)).mapInArrow(
        _flag_candidates, unflagged.schema.toNullable()
    )


def _exchange_fingerprints(
    source: StablePartitions, range_size: int
) -> StablePartitions:
    """Return one row per ``source`` row, with each partition's ``suspects`` in its first row."""
    fingerprints = source.rows().select("fingerprint")
    requests = scratch.stage(
        fingerprints.mapInArrow(
            lambda batches: _build_requests(batches, range_size), _REQUEST_SCHEMA
        )
    )
    responses = (
        requests.drop("n_rows", "bitmap")
        .groupBy("owner")
        .applyInArrow(_build_responses, _RESPONSE_SCHEMA)
    )
    by_sender = requests.unionByName(responses, allowMissingColumns=True).groupBy(
        "sender"
    )
    candidates = by_sender.applyInArrow(
        lambda messages: _merge_responses(messages, range_size), _CANDIDATES_SCHEMA
    )
    padded = (
        candidates.repartitionById(len(source), F.col("sender"))
        .select("suspects", F.explode(F.sequence(F.lit(1), "n_rows")).alias("number"))
        .select(F.when(F.col("number") == 1, F.col("suspects")).alias("suspects"))
    )
    with settings.overridden(requests.sparkSession, {SHUFFLE_CLEANUP: "false"}):
        return StablePartitions(padded)


def _build_requests(
    batches: Iterator[pa.RecordBatch], range_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield one request per owner. Its bitmap flags local duplicates and is not sent to the owner."""
    fingerprints = pa.chunked_array(
        [batch["fingerprint"] for batch in batches], pa.int64()
    )
    values, counts = np.unique(fingerprints.to_numpy(), return_counts=True)
    for owner, indices in groups(values // range_size):
        yield pa.record_batch(
            {
                "sender": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "owner": pa.array([owner], pa.int32()),
                "n_rows": [int(counts[indices].sum())],
                "n_values": [len(indices)],
                "code": [golomb.encode(values[indices] % range_size)],
                "bitmap": [np.packbits(counts[indices] > 1).tobytes()],
            }
        )


def _build_responses(messages: pa.Table) -> pa.Table:
    sizes = messages["n_values"].to_pylist()
    values = np.concatenate(
        list(map(golomb.decode, messages["code"].to_pylist(), sizes))
    )
    _, inverse, sender_counts = np.unique(
        values, return_inverse=True, return_counts=True
    )
    shared_flags = np.split(sender_counts[inverse] > 1, offsets(sizes)[1:-1])
    bitmaps = pa.array([np.packbits(flags).tobytes() for flags in shared_flags])
    return messages.select(["sender", "owner"]).append_column("bitmap", bitmaps)


def _merge_responses(messages: pa.Table, range_size: int) -> pa.Table:
    """Merge a partition's requests and responses into its row count and candidate fingerprints."""
    rows = messages.to_pylist()
    responses = {row["owner"]: row["bitmap"] for row in rows if row["code"] is None}
    requests = [row for row in rows if row["code"] is not None]
    candidates = []
    for row in requests:
        local_bitmap = np.frombuffer(row["bitmap"], np.uint8)
        shared_bitmap = np.frombuffer(responses[row["owner"]], np.uint8)
        values = golomb.decode(row["code"], row["n_values"]) + row["owner"] * range_size
        candidates.append(
            values[np.unpackbits(local_bitmap | shared_bitmap, count=len(values)) == 1]
        )
    return pa.table(
        {
            "sender": messages["sender"][:1],
            "n_rows": [sum(row["n_rows"] for row in requests)],
            "suspects": [np.concatenate(candidates).tobytes()],
        }
    )


def _flag_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    candidates = set()
    for batch in batches:
        for payload in batch["suspects"].drop_null().to_pylist():
            candidates = set(np.frombuffer(payload, np.int64).tolist())
        flags = pa.array(
            map(candidates.__contains__, batch["fingerprint"].to_pylist()), pa.bool_()
        )
        yield batch.drop_columns(["fingerprint", "suspects"]).append_column(
            "suspect", flags
        )
    release_memory()
