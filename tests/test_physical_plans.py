"""Physical plan tests: filters are pushed down, and no step shuffles all rows into one task."""

import re
from dataclasses import replace

import pytest

from revisit import settings
from revisit.columns import MODEL_INPUTS
from revisit.operators import eligibility, sampling
from revisit.operators.cohorts import filter_days, get_training_rows
from revisit.operators.ranking import with_deciles
from revisit.operators.scoring import score
from revisit.plans.registry import QUERIES
from revisit.sources import scratch
from revisit.sources.warehouse import Warehouse
from tests import tables
from tests.compare import get_physical_plan
from tests.runs import TIGHT_LIMITS
from tests.tables import SCORING_DAY, RUN_DATE


@pytest.fixture(scope="module")
def warehouse(spark, folders, tmp_path_factory):
    """Return a warehouse whose feature table is partitioned by day, as in production."""
    other_tables = {
        name: rows for name, rows in tables.awkward().items() if name != "user_features"
    }
    partitioned = Warehouse(
        spark, tables.write_warehouse(tmp_path_factory.mktemp("by_day"), other_tables)
    )
    features_df = filter_days(
        Warehouse(spark, folders["awkward"]).features(), ["2024-02-01", SCORING_DAY]
    )
    features_df.write.partitionBy("ds").parquet(partitioned.location("user_features"))
    return partitioned


@pytest.fixture
def large_route_plans(spark, warehouse, monkeypatch):
    """Return a function that captures a query's staged and final plans without lookup broadcasts."""
    session = spark.newSession()
    original_store = scratch._store
    plans = []

    def spy_store(df, *args):
        if df.sparkSession is session:
            plans.append(get_physical_plan(df))
        return original_store(df, *args)

    def capture_plans(query: str) -> str:
        with settings.overridden(session, TIGHT_LIMITS):
            plans.append(get_physical_plan(QUERIES[query](session, warehouse.folder)))
        return "\n".join(plans)

    monkeypatch.setattr(scratch, "_store", spy_store)
    return capture_plans


@pytest.fixture(scope="module")
def scores(warehouse):
    opens_only_coefs = tuple(float(name == "opens_30d") for name in MODEL_INPUTS)
    model = replace(tables.model(RUN_DATE), coefs=opens_only_coefs)
    audience = eligibility.audience(warehouse.dimensions())
    return score(filter_days(warehouse.features(), [SCORING_DAY]), audience, model)


def test_scoring_prunes_partitions_and_zero_weight_columns(scores):
    plan = get_physical_plan(scores)
    assert re.search(rf"PartitionFilters: .*ds#\d+ = {SCORING_DAY}", plan)
    assert re.search(r"PushedFilters: .*GreaterThan\(sends_30d,0\)", plan)
    assert "opens_30d" in plan and "clicks_30d" not in plan


def test_scoring_and_ranking_avoid_shuffles_and_python_udfs(scores):
    for plan in get_physical_plan(scores), get_physical_plan(with_deciles(scores)):
        assert not re.search(r"\bExchange\b|Window|Python|Cartesian|NestedLoop", plan)


def test_training_sample_prunes_partitions_without_a_shuffle(warehouse):
    sample_df = sampling.with_subset(
        sampling.sample(get_training_rows(warehouse.features(), RUN_DATE))
    )
    plan = get_physical_plan(sample_df)
    assert re.search(r"PartitionFilters: .*>= 2024-01-25.*<= 2024-02-24", plan)
    assert "Exchange" not in plan


def test_eligibility_filters_are_pushed_down(warehouse):
    plan = get_physical_plan(eligibility.subscriber_status(warehouse.dimensions()))
    assert "EqualTo(valid_date_end_key,99991231)" in plan
    assert "EqualTo(valid_date_end,9999-12-31)" in plan


@pytest.mark.parametrize(
    ("query", "day"),
    [
        ("decile_gains", "2024-02-24"),
        ("mail_fatigue", "2024-02-24"),
        ("mail_cadence_plan", SCORING_DAY),
        ("rested_user_scores", SCORING_DAY),
        ("daily_scoring_job", SCORING_DAY),
    ],
)
def test_salted_joins_preserve_partition_pruning_in_every_scan(
    large_route_plans, query, day
):
    scans = re.findall(r"Location: .*user_features.*\n(.*)", large_route_plans(query))
    assert scans and all(re.match(f"PartitionFilters: .*{day}", scan) for scan in scans)


def test_score_contributions_scans_once_without_shuffling_features(large_route_plans):
    plans = large_route_plans("score_contributions")
    assert len(re.findall("Location: .*user_features", plans)) == 1
    shuffle_inputs = re.findall(r"\) Exchange\n(Input .*)", plans)
    assert shuffle_inputs and not any(
        "opens_30d" in columns for columns in shuffle_inputs
    )
