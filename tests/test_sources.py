import uuid
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest

from revisit.columns import LEGACY_COLUMN_NAMES
from revisit.sources import schemas, scratch
from revisit.sources.local import create_local_df
from revisit.sources.partitioned import partitioned_table
from revisit.sources.versions import SnapshotTable
from revisit.sources.warehouse import Warehouse
from tests.stops import Stop, fail_after_writes
from tests.tables import SCORING_DAY, feature

SCHEMA = {"ds": "string", "n": "bigint"}
MONDAY, TUESDAY = "2024-01-01", "2024-01-02"


def make_df(spark, *rows):
    return create_local_df(spark, (dict(zip(SCHEMA, row)) for row in rows), SCHEMA)


@pytest.fixture(params=["parquet", "orc", "catalog"])
def location(request, tmp_path) -> str:
    if request.param == "catalog":
        return f"table:test_{uuid.uuid4().hex}"
    return str(tmp_path / f"table.{request.param}")


def test_overwrite_replaces_or_clears_only_specified_partitions(spark, location):
    table = partitioned_table(spark, location, SCHEMA)
    assert (table.read().collect(), table.finished()) == ([], set())
    table.overwrite(make_df(spark, (MONDAY, 1), (TUESDAY, 2)), [MONDAY, TUESDAY])
    table.overwrite(make_df(spark, (TUESDAY, 3)), [TUESDAY])
    assert sorted(table.read().collect()) == [(MONDAY, 1), (TUESDAY, 3)]
    assert table.read([TUESDAY]).collect() == [(TUESDAY, 3)]
    table.overwrite(make_df(spark), [TUESDAY])
    assert table.read().collect() == [(MONDAY, 1)]
    assert table.finished() == {MONDAY, TUESDAY}


def test_failed_overwrite_preserves_existing_partition(spark, tmp_path):
    table = partitioned_table(spark, str(tmp_path / "table"), SCHEMA)
    table.overwrite(make_df(spark, (MONDAY, 1)), [MONDAY])
    fail_last_row_expr = "if(id < 3, id, raise_error('lost')) AS n"
    failing_df = spark.range(4).selectExpr(f"'{MONDAY}' AS ds", fail_last_row_expr)
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.overwrite(failing_df, [MONDAY])
    assert table.read().collect() == [(MONDAY, 1)]


def test_date_partition_column_round_trips(spark, location):
    schema = {"n": "bigint", "day": "date"}
    row = {"n": 1, "day": date(2024, 1, 1)}
    table = partitioned_table(spark, location, schema, "day")
    table.overwrite(create_local_df(spark, [row], schema), [MONDAY])
    assert table.read([MONDAY]).first().asDict() == row


def test_interrupted_replace_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    table.replace(make_df(spark, (MONDAY, 1)))
    with fail_after_writes(tmp_path), pytest.raises(Stop):
        table.replace(make_df(spark, (MONDAY, 2)))
    assert table.read().collect() == [(MONDAY, 1)]


def test_snapshots_from_previous_runs_are_retained(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), SCHEMA).replace(make_df(spark, (MONDAY, 0)))
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    for _ in range(3):
        table.replace(table.read().selectExpr("ds", "n + 1 AS n"))
    assert table.read().collect() == [(MONDAY, 3)]
    assert sorted(int(version.name[1:]) for version in tmp_path.iterdir()) == [1, 3, 4]


def test_schema_validation_reports_all_missing_and_mistyped_columns(spark):
    df = spark.sql("SELECT 1 AS ds")
    with pytest.raises(
        schemas.SchemaError, match="t: ds is int, expected string; n is missing"
    ):
        schemas.validate_schema(df, SCHEMA, "t")


def test_reads_catalog_table_with_legacy_column_names(spark, warehouse_of):
    features_df = warehouse_of([feature("ann", visits_app_30d=3)]).features()
    legacy_names = {new: old for old, new in LEGACY_COLUMN_NAMES.items()}
    features_df.withColumnsRenamed(legacy_names).createOrReplaceTempView("old_features")
    row = (
        Warehouse(spark, locations={"user_features": "table:old_features"})
        .features()
        .first()
    )
    assert (row.ds, row.visits_app_30d) == (SCORING_DAY, 3)


def test_staged_files_remain_in_checkpoint_dir_until_scope_exits(spark):
    with scratch.scope(spark):
        file = Path.from_uri(scratch.stage(spark.range(3)).inputFiles()[0])
        assert file.exists() and file.is_relative_to(
            spark.conf.get(scratch.CHECKPOINT_DIR)
        )
    assert not file.exists()


def test_checkpoint_dir_is_required_on_a_cluster():
    session = Mock(sparkContext=Mock(master="yarn"))
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR):
        scratch.new_folder(session)
