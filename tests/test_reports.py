"""Report tests on inputs small enough to verify by hand."""

from datetime import datetime

from revisit.models.linear import LinearModel
from revisit.models.scaling import Range
from revisit.operators import eligibility
from revisit.plans.cadence.queries import mail_fatigue
from revisit.reports import cadence, deciles
from revisit.reports.explanation import top_contributions
from revisit.sources.local import create_local_df
from revisit.sources.warehouse import Warehouse
from tests.tables import RUN_DATE, feature, plain, rest, write_warehouse

_USER_DAYS_SCHEMA = {
    "user_uuid": "string",
    "ds": "string",
    "prob_decile": "bigint",
    "sends_30d": "bigint",
}


def make_user_days_df(spark, *rows):
    return create_local_df(
        spark, (dict(zip(_USER_DAYS_SCHEMA, row)) for row in rows), _USER_DAYS_SCHEMA
    )


def test_top_contributions_breaks_ties_by_feature_order_and_excludes_zeros(
    warehouse_of,
):
    feature_names = ("opens_30d", "clicks_30d", "page_views", "page_views_7d")
    bounds = tuple(Range(name, 0, 4) for name in feature_names)
    model = LinearModel(RUN_DATE, 0.0, (1.0, -1.0, 1.0, 1.0), bounds)
    warehouse = warehouse_of(
        [
            feature("ann", **dict.fromkeys(feature_names, 2)),
            feature("bob", page_views=1),
            feature("cy"),
        ]
    )
    audience = eligibility.audience(warehouse.dimensions())
    contributions_df = top_contributions(warehouse.features(), audience, model).drop(
        "ds"
    )
    assert sorted(contributions_df.collect()) == [
        ("ann", 1, "opens_30d", 2, 0.5),
        ("ann", 2, "clicks_30d", 2, -0.5),
        ("ann", 3, "page_views", 2, 0.5),
        ("bob", 1, "page_views", 1, 0.25),
    ]


def test_cadence_plan_moves_toward_typical_decile_target_by_capped_step(spark):
    scores_df = make_user_days_df(
        spark,
        ("cold", "2024-03-02", 0, 60),
        ("flooded", "2024-03-02", 9, 98),
        ("keen", "2024-03-02", 9, 1),
        ("mixed", "2024-03-01", 9, 30),
        ("mixed", "2024-03-02", 0, 8),
    )
    plan_df = cadence.build_cadence_plan(scores_df).select(
        "user_uuid", "current_sends", "planned_sends"
    )
    assert sorted(plan_df.collect()) == [
        ("cold", 14, 12),
        ("flooded", 23, 21),
        ("keen", 1, 3),
        ("mixed", 2, 3),
    ]


def test_fatigue_has_a_row_for_every_weekly_frequency(spark, warehouse_of):
    rows = [feature("ann", "2024-02-01", sends_30d=sends) for sends in (30, 31, 60, 98)]
    report_df = mail_fatigue(spark, warehouse_of(rows).folder)
    assert sorted(row.weekly_sends for row in report_df.collect()) == [7, 8, 14, 23]


def test_superseded_row_does_not_resume_paused_subscriber(spark, tmp_path):
    rows = [
        feature("ann", opens_30d=99),
        feature("ann", loaded_at=datetime(2024, 3, 3)),
    ]
    rows += [feature(f"user-{n}", opens_30d=n) for n in range(1, 12)]
    folder = write_warehouse(
        tmp_path, plain(rows) | {"dim_rested_sub_history": [rest(0)]}
    )
    warehouse = Warehouse(spark, folder)
    model = LinearModel(RUN_DATE, 0.0, (1.0,), (Range("opens_30d", 0, 99),))
    [paused] = cadence.score_paused_subscribers(
        warehouse.features(), warehouse.dimensions(), model
    ).collect()
    assert (paused.user_uuid, paused.prob_decile, paused.should_resume) == (
        "ann",
        0,
        False,
    )


def test_decile_spell_spans_month_boundary_but_ends_at_missing_day(spark):
    days = ("2024-02-28", "2024-02-29", "2024-03-01", "2024-03-03")
    spells_df = deciles.find_decile_spells(
        make_user_days_df(spark, *(("ann", day, 4, 1) for day in days))
    )
    assert sorted(spells_df.collect()) == [
        ("ann", "2024-02-28", "2024-03-01", 4, 3, False),
        ("ann", "2024-03-03", "2024-03-03", 4, 1, True),
    ]
