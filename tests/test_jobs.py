"""Jobs modify only the expected data, report the failed step, and are safe to rerun."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.ml import PipelineModel

from revisit.jobs.backfill import backfill, batch_days, rebuild_history
from revisit.jobs.current_scores import merge_days, merge_scores
from revisit.jobs.daily_scoring import Scorer, score_day
from revisit.jobs.feature_load import load_features
from revisit.jobs.late_rows import repair_late_days
from revisit.jobs.model_release import import_saved_models, publish_model
from revisit.jobs.retrain import retrain
from revisit.jobs.rollback import roll_back
from revisit.jobs.steps import StepFailed
from revisit.models.forest import FOREST, Forest
from revisit.models.linear import ModelError
from revisit.models.spark_ml import as_linear_model
from revisit.sources import schemas
from revisit.sources.local import create_local_df
from revisit.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, stated
from tests.stops import data_files, fail_after_writes
from tests.tables import (
    SCORING_DAY,
    RUN_DATE,
    feature,
    model,
    plain,
    write_table,
    write_warehouse,
)

OLD = model(date(2024, 2, 12))
LIVE = model(date(2024, 2, 26))
DAYS = ["2024-02-20", "2024-03-01", SCORING_DAY]
ROWS = [feature(f"user-{n}", ds, opens_30d=n) for ds in DAYS for n in range(12)]


@pytest.fixture
def live(outputs):
    """Return the job outputs with a live model already published."""
    outputs.models.publish(LIVE)
    return outputs


def test_rescoring_overwrites_only_the_target_partition(warehouse_of, live):
    backfill(warehouse_of(ROWS), live)
    other_day_files = data_files(live.location("scores"), "ds=2024-03-01")
    assert score_day(warehouse_of(ROWS[-3:]), live, RUN_DATE).n_rows == 3
    assert score_day(warehouse_of(ROWS[:3]), live, RUN_DATE).n_rows == 0
    assert live.scores.read().count() == 24
    assert data_files(live.location("scores"), "ds=2024-03-01") == other_day_files


def test_scoring_without_model_fails_before_writing(warehouse_of, outputs):
    with pytest.raises(StepFailed, match="load the live model"):
        score_day(warehouse_of(ROWS), outputs, RUN_DATE)
    assert not Path(outputs.folder).exists()


def test_scoring_reports_table_with_missing_column(warehouse_of, live):
    warehouse = warehouse_of(ROWS)
    misconfigured = replace(
        warehouse, locations={"dim_user": warehouse.location("saved_models")}
    )
    with pytest.raises(
        StepFailed, match="read the warehouse tables: dim_user: uuid is missing"
    ):
        score_day(misconfigured, live, RUN_DATE)


def test_interrupted_backfill_resumes_without_rewriting_completed_days(
    warehouse_of, live
):
    warehouse = warehouse_of(ROWS)
    with fail_after_writes(live.folder, after=1), pytest.raises(StepFailed):
        backfill(warehouse, live, batch_rows=1)
    first_day_files = data_files(live.location("scores"), "ds=2024-02-20")
    assert backfill(warehouse, live, first_day=date(2024, 3, 3)) == []
    assert backfill(warehouse, live) == DAYS[1:]
    assert data_files(live.location("scores"), "ds=2024-02-20") == first_day_files
    assert_same_rows(live.scores.read(), stated(warehouse.folder, "score_backfill"))


def test_batching_never_splits_a_day():
    row_counts = {"a": 4, "b": 5, "c": 30, "d": 1}
    assert list(batch_days(row_counts, 10)) == [["a", "b"], ["c"], ["d"]]


def test_repair_rewrites_only_days_with_new_rows_and_is_idempotent(warehouse_of, live):
    backfill(warehouse_of(ROWS), live)
    files_before = data_files(live.location("scores"), "ds=2024-02-20")
    late_rows = [
        feature("user-0", SCORING_DAY, opens_30d=99, loaded_at=datetime(2024, 3, 9)),
        feature("user-0", "2024-02-20", sends_30d=0, loaded_at=datetime(2024, 3, 9)),
    ]
    warehouse = warehouse_of(ROWS + late_rows)
    scorer = Scorer.load(warehouse, live)
    for expected in [SCORING_DAY], []:
        report = repair_late_days(scorer, live).collect()
        assert [day.ds for day in report if day.rewritten] == expected
    assert data_files(live.location("scores"), "ds=2024-02-20") == files_before
    assert_same_rows(live.scores.read(), stated(warehouse.folder, "score_backfill"))


def test_repair_is_triggered_by_late_rows_not_audience_size(spark, tmp_path, live):
    def build_without_user(user_index: int, rows: list[dict]) -> Warehouse:
        tables = plain(rows)
        del tables["dim_user"][user_index]
        return Warehouse(
            spark, write_warehouse(tmp_path / f"{user_index}-{len(rows)}", tables)
        )

    def run_repair(warehouse: Warehouse) -> list[str]:
        report_df = repair_late_days(Scorer.load(warehouse, live), live)
        return [day.ds for day in report_df.collect() if day.rewritten]

    rows = [*ROWS, feature("never mailed", sends_30d=0)]
    late_rows = [
        feature(f"user-{n}", DAYS[n], loaded_at=datetime(2024, 3, 9)) for n in (0, 2)
    ]
    backfill(build_without_user(12, rows), live)
    assert run_repair(build_without_user(0, rows + late_rows)) == [SCORING_DAY]
    assert live.scores.read([SCORING_DAY]).where("user_uuid = 'user-2'").count() == 2
    files_before = data_files(live.location("scores"), f"ds={SCORING_DAY}")
    backdated_row = feature("user-1", DAYS[1])
    assert run_repair(build_without_user(12, [*rows, late_rows[1], backdated_row])) == [
        DAYS[1]
    ]
    assert data_files(live.location("scores"), f"ds={SCORING_DAY}") == files_before


@pytest.mark.parametrize("column", ["page_views_7d", "total_gp_30d", "ds"])
def test_jobs_fail_when_a_later_file_is_missing_a_column(
    tmp_path, warehouse_of, live, column
):
    folder = tmp_path / "features"
    write_table(folder / "0.parquet", "user_features", ROWS[::2])
    write_table(folder / "1.parquet", "user_features", ROWS[1::2], without=column)
    warehouse = replace(warehouse_of(ROWS), locations={"user_features": str(folder)})
    for job, argument in (
        (score_day, RUN_DATE),
        (retrain, RUN_DATE),
        (load_features, "full"),
    ):
        with pytest.raises(
            StepFailed, match=f"user_features: {column} is missing from a file"
        ):
            job(warehouse, live, argument)
    assert [path.name for path in Path(live.folder).iterdir()] == ["models"]


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_schema_is_validated_only_for_scanned_partitions(
    tmp_path, warehouse_of, live, file_format
):
    path = str(tmp_path / f"features.{file_format}")
    warehouse = warehouse_of(ROWS)
    for day, missing_columns in zip(DAYS, ([], ["opens_30d"], [])):
        day_df = (
            warehouse.features().where(f"ds = '{day}'").drop("ds", *missing_columns)
        )
        day_df.write.save(f"{path}/ds={day}", file_format)
    warehouse = replace(warehouse, locations={"user_features": path})
    assert score_day(warehouse, live, RUN_DATE).n_rows == 12
    with pytest.raises(StepFailed, match="opens_30d is missing"):
        score_day(warehouse, live, date(2024, 3, 3))


def test_merge_rejects_missing_or_partially_written_days(warehouse_of, live):
    with fail_after_writes(live.folder), pytest.raises(StepFailed):
        score_day(warehouse_of(ROWS), live, RUN_DATE)
    for day in DAYS[1:]:
        with pytest.raises(StepFailed, match=f"no finished day {day}"):
            merge_days(live, [day])
    assert live.current_scores.read().isEmpty()


def test_merge_never_overwrites_newer_score_with_older_one(spark, outputs):
    def upsert(*rows):
        records = (dict(zip(schemas.CURRENT_SCORES, row)) for row in rows)
        merge_scores(
            outputs.current_scores,
            create_local_df(spark, records, schemas.CURRENT_SCORES),
        )

    ann = ("ann", SCORING_DAY, 0.2, 0.0, 1)
    bob = ("bob", DAYS[0], 0.4, 0.0, 3)
    upsert(ann, ("ann", SCORING_DAY, 0.1, 0.0, 0))
    for _ in range(2):
        upsert(("ann", DAYS[0], 0.9, 1.0, 9), bob)
    assert sorted(outputs.current_scores.read().collect()) == [ann, bob]


def test_interrupted_rollback_resumes_and_is_idempotent(warehouse_of, outputs):
    warehouse = warehouse_of(ROWS)
    history = outputs.score_history
    outputs.models.publish(model(date(2024, 1, 1)))
    import_saved_models(warehouse, outputs)
    rebuild_history(warehouse, outputs, outputs.models.history())
    files_before = data_files(outputs.location("score_history"), "ds=2024-02-20")
    with fail_after_writes(outputs.location("score_history"), after=1), pytest.raises(
        StepFailed
    ):
        roll_back(warehouse, outputs, LIVE.retrain_date, batch_rows=1)
    assert roll_back(warehouse, outputs, LIVE.retrain_date) == [SCORING_DAY]
    assert roll_back(warehouse, outputs, LIVE.retrain_date) == []
    assert import_saved_models(warehouse, outputs) == []
    assert outputs.models.live() == OLD
    assert history.read().groupBy("retrain_date").count().collect() == [
        (OLD.retrain_date, 36)
    ]
    assert (
        data_files(outputs.location("score_history"), "ds=2024-02-20") == files_before
    )


def test_rollback_rescores_partitions_used_for_mailing(
    spark, tmp_path, warehouse_of, outputs
):
    warehouse = warehouse_of(ROWS)
    outputs.models.publish(OLD)
    backfill(warehouse, outputs, last_day=date(2024, 2, 20))
    files_before = data_files(outputs.location("scores"), "ds=2024-02-20")
    outputs.models.publish(LIVE)
    backfill(warehouse, outputs)
    for expected in DAYS[1:], []:
        assert roll_back(warehouse, outputs, LIVE.retrain_date) == expected
    baseline_dir = write_warehouse(
        tmp_path / "before", plain(ROWS) | {"saved_models": [OLD.to_record()]}
    )
    assert_same_rows(outputs.scores.read(), stated(baseline_dir, "score_backfill"))
    assert data_files(outputs.location("scores"), "ds=2024-02-20") == files_before


def test_linear_and_forest_models_are_archived_intact_and_restorable(
    spark, folders, live
):
    warehouse = Warehouse(spark, folders["awkward"])
    store = live.models
    linear_model = retrain(warehouse, live, date(2024, 3, 1), sample_rate=1).model
    forest_model = retrain(
        warehouse, live, date(2024, 3, 3), sample_rate=0.3, kind=FOREST
    ).model
    with fail_after_writes(live.location("models"), after=1), pytest.raises(StepFailed):
        retrain(warehouse, live, RUN_DATE, sample_rate=1, max_iterations=1)
    assert isinstance(store.live(), Forest)
    with pytest.raises(ModelError, match="no export"):
        store.export_path()

    publish_model(live, model(RUN_DATE))
    assert store.history() == [LIVE, linear_model, forest_model, model(RUN_DATE)]
    exported_pipeline = PipelineModel.load(store.export_path("lrModel_20240303"))
    assert as_linear_model(exported_pipeline, linear_model.retrain_date) == linear_model
    rebuild_history(warehouse, live, store.history(), first_day=date(2024, 2, 29))
    model_by_day_df = (
        live.score_history.read().selectExpr("day(ds)", "day(retrain_date)").distinct()
    )
    assert sorted(model_by_day_df.collect()) == [(1, 3), (2, 4), (29, 1)]
    assert store.withdraw(RUN_DATE) == store.live() == forest_model


def test_retrain_saves_and_publishes_the_returned_coefficients(spark, folders, outputs):
    publish_model(outputs, LIVE)
    files_before = data_files(
        outputs.location("coefficients"), "retrain_date=2024-02-26"
    )
    result = retrain(
        Warehouse(spark, folders["awkward"]), outputs, RUN_DATE, 1, min_sends=0
    )
    fitted = result.model
    assert outputs.models.models() == {"lrModel": fitted, "lrModel_20240304": LIVE}
    published = (
        outputs.coefficients.read([str(RUN_DATE)]).select("feats", "coef").collect()
    )
    assert dict(published) == {
        r.name: coef for r, coef in zip(fitted.bounds, fitted.coefs)
    }
    assert outputs.metrics.read().first().asDict() == result.metrics()
    assert (
        data_files(outputs.location("coefficients"), "retrain_date=2024-02-26")
        == files_before
    )
    pdf = stated(folders["awkward"], "prepared_rows").to_pandas().query("sends_30d > 0")
    pdf = pdf.query(
        "'2024-01-25' <= ds <= '2024-02-24' and 0 <= next_7d_page_views < 1000"
    )
    assert result.n_train + result.holdout.n_rows == len(pdf)


def test_retrain_on_single_class_data_publishes_nothing(warehouse_of, live):
    with pytest.raises(StepFailed, match="fit the model"):
        retrain(warehouse_of(ROWS), live, RUN_DATE, sample_rate=1)
    assert live.models.models() == {"lrModel": LIVE}
    assert live.coefficients.finished() == set()


def test_feature_load_is_idempotent_and_lossless(spark, warehouse_of, outputs):
    invalid_rows = [feature("ann", "2024-02-30", opens_30d=1), feature("", opens_30d=2)]
    source = warehouse_of(ROWS + invalid_rows)
    for _ in range(2):
        assert load_features(source, outputs) == DAYS
    target = Warehouse(
        spark, locations={"user_features": outputs.location("features", ".orc")}
    )
    assert_same_rows(target.features(), warehouse_of(ROWS).features())
    quarantined = outputs.quarantine.read().select("opens_30d", "disposition").collect()
    assert sorted(quarantined) == [(1, "bad_ds"), (2, "no_user")]
