import math
from datetime import date, datetime
from decimal import Decimal

from revisit import schedule
from revisit.functions.days import is_late, is_valid_day
from revisit.operators import cleaning, cohorts
from revisit.sources import schemas
from revisit.sources.local import create_local_df
from tests.tables import RUN_DATE, feature


def make_features_df(spark, rows):
    return create_local_df(
        spark, (dict.fromkeys(schemas.FEATURES) | r for r in rows), schemas.FEATURES
    )


def values(df, column) -> list:
    return [row[0] for row in df.select(column).collect()]


def test_nulls_are_filled_by_data_type(spark):
    dtypes = (
        "string",
        "int",
        "double",
        "decimal(5,2)",
        "date",
        "boolean",
        "array<int>",
    )
    nulls_df = spark.range(1).selectExpr(
        *(f"CAST(NULL AS {t}) AS c{i}" for i, t in enumerate(dtypes))
    )
    assert cleaning.fill_missing(nulls_df).first() == (
        "U",
        0,
        0.0,
        Decimal(0),
        None,
        None,
        None,
    )


def test_non_finite_values_become_zero(spark):
    amounts = (math.nan, math.inf, -math.inf, -2.5)
    cleaned_df = cleaning.clean(
        make_features_df(spark, [feature("ann", nob_30d=amount) for amount in amounts])
    )
    assert values(cleaned_df, "nob_30d") == [0, 0, 0, -2.5]


def test_ratio_is_zero_when_denominator_is_zero_or_null(spark):
    pairs = ((6, 0), (0, 0), (6, 3), (None, 3), (6, None))
    rows = [
        feature("ann", deal_views_7d=deals, page_views_7d=pages)
        for deals, pages in pairs
    ]
    assert values(
        cleaning.clean(make_features_df(spark, rows)), "page_view_ctr_7d"
    ) == [0, 0, 2, 0, 0]


def test_only_infinities_are_replaced(spark):
    row = feature(
        "ann", nob_30d=math.inf, total_gp_30d=-math.inf, predicted_cv=math.nan
    )
    actual = cleaning.replace_infinite(
        make_features_df(spark, [row]), replacement=-7.0
    ).first()
    assert (actual.nob_30d, actual.total_gp_30d, actual.push_nob_30d) == (-7, -7, None)
    assert math.isnan(actual.predicted_cv)
    assert actual.n_replaced == 2


def test_null_outcome_is_labelled_zero_and_bots_are_excluded(spark):
    outcomes = (-1, 0, None, 1, 999, 1000)
    rows = [
        feature(str(views), "2024-02-01", next_7d_page_views=views)
        for views in outcomes
    ]
    labelled_df = cohorts.get_training_rows(
        make_features_df(spark, rows), RUN_DATE
    ).select("user_uuid", "label")
    assert dict(labelled_df.collect()) == {"0": 0, "None": 0, "1": 1, "999": 1}


def test_training_window_bounds_are_inclusive(spark):
    days = ("2024-01-24", "2024-01-25", "2024-02-24", "2024-02-25", None)
    window_df = cohorts.filter_training_window(
        make_features_df(spark, [feature("ann", ds) for ds in days]), RUN_DATE
    )
    assert values(window_df, "ds") == ["2024-01-25", "2024-02-24"]


def test_scoring_day_is_two_calendar_days_before_run_date():
    assert schedule.scoring_day(date(2024, 3, 1)) == "2024-02-28"


def test_valid_day_requires_real_date_in_strict_iso_format(spark):
    days = (
        "2024-02-29",
        "2023-02-29",
        "2024-2-5",
        "2024-02-05\n",
        "2024-02-1T",
        "20240205",
        None,
    )
    df = make_features_df(spark, [feature("ann", ds) for ds in days])
    assert values(df, is_valid_day()) == [True] + [False] * 6


def test_row_is_late_only_if_loaded_after_nightly_run(spark):
    load_times = (datetime(2024, 3, 4, 2), datetime(2024, 3, 4, 2, 0, 0, 1))
    df = make_features_df(
        spark, [feature("ann", loaded_at=loaded_at) for loaded_at in load_times]
    )
    assert values(df, is_late()) == [False, True]
