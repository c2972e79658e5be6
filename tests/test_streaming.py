"""Streaming output matches batch output regardless of row order, batching or restarts."""

import random
import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from revisit import settings
from revisit.jobs.retention import RetentionPolicy, list_expired_folders
from revisit.sources.schemas import SchemaError
from revisit.sources.warehouse import Warehouse
from revisit.streaming.arrivals import count_arrivals
from revisit.streaming.propensity import (
    detect_propensity_drops,
    follow_users,
    recent_days,
)
from revisit.streaming.runner import FeatureStream
from revisit.streaming.scoring import append_scores, publish_deciles
from tests import tables
from tests.compare import assert_same_rows, stated
from tests.stops import Stop

# (streaming job, reference query name, function that reads the job's output)
JOBS = [
    (
        append_scores,
        "stream_scoring",
        lambda outputs: outputs.stream_scores.read().drop("batch"),
    ),
    (publish_deciles, "score_backfill", lambda outputs: outputs.scores.read()),
    (
        follow_users,
        "stream_user_propensity",
        lambda outputs: detect_propensity_drops(recent_days(outputs).read()),
    ),
    (
        count_arrivals,
        "stream_partition_arrivals",
        lambda outputs: outputs.arrivals.read(),
    ),
]

FEATURE_ROWS = [tables.feature(f"user-{n}", opens_30d=n) for n in range(12)]


class FailBeforeCommitStream(FeatureStream):
    """Fails after writing a micro-batch but before committing it, forcing a replay on restart."""

    def start(self, job, stream, write, mode="append"):
        def write_and_fail(batch_df, batch_id):
            write(batch_df, batch_id)
            raise Stop

        return super().start(job, stream, write_and_fail, mode)


@pytest.mark.parametrize(
    ("job", "statement", "result"), JOBS, ids=[name for _, name, _ in JOBS]
)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, tmp_path, outputs, job, statement, result
):
    source_tables = tables.awkward()
    rows = [
        row
        for row in source_tables["user_features"]
        if not "2" < (row["ds"] or "") < "2024-02-28"
    ]
    random.Random(0).shuffle(rows)
    warehouse_dir = tables.write_warehouse(
        tmp_path / "whole", source_tables | {"user_features": rows}
    )
    input_dir = tmp_path / "inbox"
    warehouse = Warehouse(spark, warehouse_dir, {"user_features": str(input_dir)})
    outputs.models.publish(warehouse.live_model())

    tables.write_table(input_dir / "0.parquet", "user_features", rows[::2])
    with pytest.raises(StreamingQueryException, match="Stop"):
        job(FailBeforeCommitStream(warehouse, outputs)).awaitTermination()
    tables.write_table(input_dir / "1.parquet", "user_features", rows[1::2])
    job(FeatureStream(warehouse, outputs, files_per_batch=1)).awaitTermination()
    assert_same_rows(result(outputs), stated(warehouse_dir, statement))

    files_before = set(Path(outputs.folder).rglob("part-*"))
    job(FeatureStream(warehouse, outputs)).awaitTermination()
    assert set(Path(outputs.folder).rglob("part-*")) == files_before


def test_rejects_files_with_mismatched_schema(warehouse_of, outputs):
    warehouse = warehouse_of([])
    misconfigured_warehouse = replace(
        warehouse, locations={"user_features": warehouse.location("dim_user")}
    )
    with pytest.raises(SchemaError, match="user_uuid is missing"):
        FeatureStream(misconfigured_warehouse, outputs).rows()


@pytest.fixture
def deliver(warehouse_of, outputs, tmp_path):
    """Return a helper that writes rows to a new input file and runs a job to completion."""
    input_dir = tmp_path / "inbox"
    warehouse = replace(
        warehouse_of(FEATURE_ROWS), locations={"user_features": str(input_dir)}
    )
    outputs.models.publish(warehouse.live_model())

    def run(job, rows: list[dict], without: str = "") -> None:
        file = input_dir / f"{len(list(input_dir.glob('*')))}.parquet"
        tables.write_table(file, "user_features", rows, without)
        job(FeatureStream(warehouse, outputs)).awaitTermination()

    return run


@pytest.mark.parametrize(
    ("job", "column"), [(append_scores, "sends_30d"), (count_arrivals, "nob_30d")]
)
def test_missing_column_in_later_file_fails_batch(deliver, outputs, job, column):
    deliver(job, FEATURE_ROWS)
    files_before = set(Path(outputs.folder).rglob("part-*"))
    with pytest.raises(
        StreamingQueryException, match=f"{column} is missing from a file"
    ):
        deliver(job, FEATURE_ROWS, without=column)
    assert set(Path(outputs.folder).rglob("part-*")) == files_before


def test_batch_writes_only_updated_users_until_state_compaction(
    spark, deliver, outputs
):
    with settings.overridden(spark, {settings.COMPACT_AFTER: 2}):
        deliver(follow_users, FEATURE_ROWS)
        for day in "2024-03-03", "2024-03-04":
            deliver(follow_users, [tables.feature("user-0", day)])
    versions = sorted(Path(outputs.location("recent_days")).iterdir())
    assert [pq.read_table(version).num_rows for version in versions] == [12, 1, 1, 13]
    assert recent_days(outputs).read().count() == 13
    assert list_expired_folders(outputs, tables.RUN_DATE) == []
    assert list_expired_folders(outputs, tables.RUN_DATE, RetentionPolicy(1)) == list(
        map(str, versions[:3])
    )


def test_processes_late_rows_after_unranked_scores_expire(
    deliver, warehouse_of, outputs
):
    deliver(publish_deciles, FEATURE_ROWS[:8])
    assert list_expired_folders(outputs, tables.RUN_DATE) == []
    [expired_dir] = list_expired_folders(outputs, date(2024, 4, 1))
    shutil.rmtree(expired_dir)
    deliver(publish_deciles, FEATURE_ROWS[8:])
    assert_same_rows(
        outputs.scores.read(),
        stated(warehouse_of(FEATURE_ROWS).folder, "score_backfill"),
    )
