import math
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler

from revisit.models.linear import LinearModel, ModelError, with_margins
from revisit.models.scaling import Range, scale
from revisit.models.spark_ml import as_linear_model
from revisit.sources.files import HadoopPath
from tests.stops import Stop, fail_after_writes
from tests.tables import model

FIRST, SECOND, THIRD = (model(date(2024, 1, day)) for day in (1, 15, 29))


@pytest.fixture
def store(outputs):
    outputs.models.publish(FIRST)
    outputs.models.publish(SECOND)
    return outputs.models


def test_scaling_does_not_clip_and_maps_constant_feature_to_one_half(spark):
    df = spark.sql("SELECT * FROM VALUES (20, 7), (-5, 5) AS t(wide, constant)")
    scaled_df = scale(df, (Range("wide", 0, 10), Range("constant", 5, 5)))
    assert scaled_df.collect() == [(2.0, 0.5), (-0.5, 0.5)]


def test_multi_model_scoring_uses_per_model_bounds(spark):
    narrow = LinearModel(
        date(2024, 1, 1), 1.0, (2.0, 4.0), (Range("a", 1, 3), Range("b", 5, 5))
    )
    wide = LinearModel(
        date(2024, 1, 2), 0.0, (1.0, -1.0), (Range("a", -6, 4), Range("b", 0, 16))
    )
    df = spark.sql("SELECT 4 AS a, 8 AS b")
    assert narrow.with_margin(df).first().margin == pytest.approx(6)
    scored_rows = with_margins(df, [narrow, wide]).collect()
    assert [row.margin for row in scored_rows] == pytest.approx([6, 0.5])


@pytest.mark.parametrize(
    "damage",
    [
        {"intercept": math.inf},
        {"coefs": [1.0]},
        {"mins": [0.0]},
        {"mins": [1000.0] * 41},
    ],
)
def test_rejects_invalid_model_record(damage):
    with pytest.raises(ModelError):
        LinearModel.from_record(FIRST.to_record() | damage)


def test_rejects_unexpected_pipeline_stages(spark):
    with pytest.raises(ModelError, match="unexpected stages"):
        as_linear_model(PipelineModel([VectorAssembler()]), date(2024, 1, 1))


def test_publish_archives_live_model_under_new_date(store):
    assert store.models() == {"lrModel": SECOND, "lrModel_20240115": FIRST}
    assert store.history() == [FIRST, SECOND]


def test_republishing_live_model_is_a_noop(store, outputs):
    paths_before = set(Path(outputs.folder).rglob("*"))
    store.publish(SECOND)
    assert set(Path(outputs.folder).rglob("*")) == paths_before


def test_same_day_retrain_preserves_archived_model(store):
    refitted = replace(SECOND, intercept=3.0)
    store.publish(refitted)
    assert store.models() == {"lrModel": refitted, "lrModel_20240115": FIRST}


def test_publish_rejects_model_older_than_live_model(store):
    with pytest.raises(ModelError, match="older"):
        store.publish(FIRST)


@pytest.mark.parametrize("saved", [0, 1])
def test_interrupted_publish_preserves_live_model(store, outputs, saved):
    with fail_after_writes(outputs.folder, after=saved), pytest.raises(Stop):
        store.publish(THIRD)
    assert store.live() == SECOND
    store.publish(THIRD)
    assert store.history() == [FIRST, SECOND, THIRD]


def test_withdraw_is_idempotent(store):
    store.publish(THIRD)
    for _ in range(2):
        assert store.withdraw(THIRD.retrain_date) == SECOND
    assert store.history() == [FIRST, SECOND]
    assert store.models()["withdrawn_20240129"] == THIRD


def test_only_the_live_model_can_be_withdrawn(store):
    with pytest.raises(ModelError, match="the live model is of 2024-01-15"):
        store.withdraw(FIRST.retrain_date)


def test_withdraw_without_previous_version_keeps_model_live(outputs):
    outputs.models.publish(FIRST)
    assert outputs.models.withdraw(FIRST.retrain_date) is None
    assert outputs.models.live() == FIRST


def test_rejects_truncated_model_file(spark, outputs):
    outputs.models.publish(FIRST)
    [model_file] = Path(outputs.folder).rglob("model.json")
    # Truncate the file to simulate corruption.
    HadoopPath(spark, str(model_file)).write_text(model_file.read_text()[:100])
    with pytest.raises(ModelError, match="not a whole model"):
        outputs.models.live()
