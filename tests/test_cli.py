import json

import pytest

from revisit.cli import main
from tests.compare import assert_same_rows, stated
from tests.tables import SCORING_DAY


@pytest.fixture
def call(folders, outputs, capsys):
    """Run a CLI job on the ``awkward`` warehouse and return its exit code and JSON report."""

    def run_cli(*args: str) -> tuple[int, dict]:
        path_args = ["--warehouse", folders["awkward"], "--outputs", outputs.folder]
        exit_code = main([*args, *path_args, "--run-date", "2024-03-04"])
        return exit_code, json.loads(capsys.readouterr().out.splitlines()[-1])

    return run_cli


def test_nightly_jobs_end_to_end(call, folders, outputs):
    assert call("import-models")[1]["models"] == [
        "2024-01-15",
        "2024-02-12",
        "2024-02-26",
    ]
    exit_code, report = call("score")
    expected = stated(folders["awkward"], "daily_scoring_job")
    assert (exit_code, report["status"], report["ds"]) == (0, "completed", SCORING_DAY)
    assert report["n_rows"] == expected.num_rows
    assert_same_rows(outputs.scores.read(), expected)
    assert call("repair-late-rows", "--first-day", SCORING_DAY)[1]["days"] == []
    assert call("backfill", "--first-day", SCORING_DAY, "--redo")[1]["days"] == [
        SCORING_DAY
    ]
    assert call("merge-scores")[1]["days"] == [SCORING_DAY]
    assert outputs.current_scores.read().count() == len(expected["user_uuid"].unique())


def test_failure_report_includes_failed_step(call):
    exit_code, report = call("score")
    assert (exit_code, report["status"], report["step"]) == (
        1,
        "failed",
        "load the live model",
    )


def test_retrain_reports_aucs_and_honours_location_override(spark, call):
    location_override = "coefficients=table:published_coefficients"
    _, report = call("retrain", "--sample-rate", "0.8", "--location", location_override)
    assert report["area_under_roc"] > 0.5 and report["area_under_pr"] > 0
    assert spark.table("published_coefficients").count() == 41


def test_query_writes_output_and_refuses_to_overwrite(spark, call, folders):
    _, report = call("query", "training_cohort")
    output_df = spark.read.parquet(report["path"])
    assert_same_rows(output_df, stated(folders["awkward"], "training_cohort"))
    exit_code, report = call("query", "training_cohort")
    assert exit_code == 1 and "already exists" in report["error"]


def test_unsupported_location_override_is_rejected(call):
    with pytest.raises(SystemExit):
        call("score", "--location", "score=elsewhere")
    exit_code, report = call(
        "query", "clean_features", "--location", "user_features=elsewhere"
    )
    assert exit_code == 1 and "--warehouse only" in report["error"]
    exit_code, report = call("score", "--location", "models=table:models")
    assert exit_code == 1 and "must be a folder" in report["error"]


def test_rollback_restores_previous_model(call, outputs):
    call("import-models")
    assert call("rebuild-history", "--first-day", SCORING_DAY)[1]["days"] == [
        SCORING_DAY
    ]
    assert SCORING_DAY in call("roll-back", "2024-02-26")[1]["days"]
    assert str(outputs.models.live().retrain_date) == "2024-02-12"


def test_loaded_features_can_be_streamed(call, outputs):
    assert SCORING_DAY in call("load-features")[1]["days"]
    location_override = f"user_features={outputs.location('features', '.orc')}"
    assert call("stream", "arrivals", "--location", location_override)[0] == 0
    counts_df = outputs.arrivals.read().groupBy("ds").sum("n_rows")
    assert dict(counts_df.collect()) == dict(
        outputs.features.read().groupBy("ds").count().collect()
    )
