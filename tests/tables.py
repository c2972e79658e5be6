"""Builders for small test warehouses. All users, amounts and models are synthetic."""

import math
import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from revisit.columns import AMOUNTS, MODEL_INPUTS, MEASURES
from revisit.models.linear import LinearModel
from revisit.models.scaling import Range
from revisit.sources.warehouse import TABLES

RUN_DATE = date(2024, 3, 4)
SCORING_DAY = "2024-03-02"
HOT_USER = "00000000-0000-0000-0000-000000000000"

Tables = dict[str, list[dict]]

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}

_MALFORMED_DAYS = (
    None,
    "",
    "U",
    "20240205",
    "2024-2-5",
    "2024-02-30",
    "2024-02-1T",
    "2024-02-05 00:00:00",
    "2024-02-05\n",
    " 2024-03-02",
)

_SEGMENTS = ("new", "new", "loyal", "loyal", "Loyal", "it's `odd` é", "", "U", None)


def feature(user: str | None, ds: str | None = SCORING_DAY, **overrides) -> dict:
    """Build an on-time feature row for a recently mailed user. Unspecified columns are null."""
    return {
        "user_uuid": user,
        "ds": ds,
        "sends_30d": 5,
        "loaded_at": datetime(2023, 1, 1),
    } | overrides


def account(uuid: str | None, key: int | None, **overrides) -> dict:
    defaults = {"status": "active", "current_ind": 1, "user_brand_affiliation": "test"}
    return {"uuid": uuid, "true_user_key": key} | defaults | overrides


def subscription(
    key: int | None, start=20230101, end=99991231, status="active"
) -> dict:
    period = {"valid_date_start_key": start, "valid_date_end_key": end}
    return {"user_key": key, "status": status} | period


def rest(key: int | None, start="2023-01-01", end="9999-12-31", rested=1) -> dict:
    return {
        "user_key": key,
        "rested_ind": rested,
        "valid_date_start": start,
        "valid_date_end": end,
    }


def model(retrain_date: date) -> LinearModel:
    """Build a model with random coefficients, some zero. ``unsubs_180d`` is a constant feature."""
    rng = random.Random(retrain_date.toordinal())
    coefs = tuple(
        0.0 if index % 7 == 5 else rng.uniform(-1, 1)
        for index in range(len(MODEL_INPUTS))
    )
    bounds = tuple(
        (
            Range(name, 1.0, 1.0)
            if name == "unsubs_180d"
            else Range(name, rng.choice((0.0, -1.0)), rng.uniform(4, 40))
        )
        for name in MODEL_INPUTS
    )
    return LinearModel(retrain_date, rng.uniform(-0.5, 0.5), coefs, bounds)


def write_table(
    path: Path, table: str, rows: Iterable[Mapping], without: str = ""
) -> None:
    columns = TABLES[table].items()
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in columns if name != without}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_warehouse(folder: Path, tables: Tables) -> str:
    for table, rows in tables.items():
        write_table(folder / f"{table}.parquet", table, rows)
    return str(folder)


def plain(features: list[dict]) -> Tables:
    """Build tables from feature rows, with one eligible account per user and two saved models."""
    users = dict.fromkeys(row["user_uuid"] for row in features)
    return {
        "user_features": features,
        "dim_user": [account(user, key) for key, user in enumerate(users)],
        "dim_subscriber_history": [subscription(key) for key in range(len(users))],
        "dim_rested_sub_history": [],
        "saved_models": [model(date(2024, 2, day)).to_record() for day in (12, 26)],
        "mail_log": [],
        "user_orders": [],
    }


def empty() -> Tables:
    """Build tables that are empty except for the saved models."""
    return plain([])


def one_label() -> Tables:
    """Build a single-class dataset in which no user revisits."""
    days = ("2024-01-30", "2024-02-14", "2024-02-24", SCORING_DAY)
    return plain(
        [feature(f"user-{n}", ds, opens_30d=n) for n in range(30) for ds in days]
    )


def awkward() -> Tables:
    """Build tables with all dirty-data edge cases and skew: one user has a third of feature rows."""
    rng = random.Random(7)
    users = [f"user-{i}" for i in range(40)] + ["U", "", " padded ", "stranger"]
    retrain_dates = (date(2024, 1, 15), date(2024, 2, 12), date(2024, 2, 26))
    return {
        "user_features": _edge_case_features(rng, users),
        **_edge_case_dimensions(rng, users[:-1]),
        "saved_models": [model(day).to_record() for day in reversed(retrain_dates)],
        **_edge_case_mails_and_orders(rng, [*users, None, HOT_USER]),
    }


def learnable() -> Tables:
    """Extend ``awkward`` with enough training rows that a fit on a sample is close to a full fit."""
    rng, tables = random.Random(8), awkward()
    days = [date(2024, 2, day) for day in range(1, 25)] * 500
    tables["user_features"] += [_edge_case_row(rng, HOT_USER, day) for day in days]
    return tables


def _edge_case_features(rng: random.Random, users: list[str]) -> list[dict]:
    offsets = (-60, 0, 1, 2, 5, 15, *range(20, 33))
    days = [date(2024, 1, 30) + timedelta(days=offset) for offset in offsets]
    rows = [
        _edge_case_row(rng, user, day)
        for day in days
        for user in [*users, None, *[HOT_USER] * 21]
        if rng.random() < 0.93
    ]
    rows += [
        _edge_case_row(rng, users[0], days[0]) | {"ds": ds} for ds in _MALFORMED_DAYS
    ]
    # A day with a single, late-arriving row.
    rows.append(
        _edge_case_row(rng, HOT_USER, days[-1]) | {"ds": "2024-02-10", "sends_30d": 1}
    )
    restated = [
        row
        | {
            "opens_30d": 50,
            "loaded_at": row["loaded_at"] + timedelta(days=rng.choice((0, 3))),
        }
        for row in rng.sample(rows, 60)
    ]
    return rows + restated + rng.sample(rows, 60)


def _edge_case_row(rng: random.Random, user: str | None, day: date) -> dict:
    def random_count() -> int | None:
        return rng.choice((None, -1, 0, 0, 1, 2, 3, 5, 8))

    def random_amount() -> float | None:
        edge_value = rng.choice((None, math.nan, math.inf, -math.inf, 0.0))
        return edge_value if rng.random() < 0.2 else rng.uniform(-5, 30)

    measures = {
        name: random_amount() if name in AMOUNTS else random_count()
        for name in MEASURES
    }
    measures["l2_ha_visits_30"] = 0
    revisited = rng.random() < 0.2 + 0.09 * (measures["page_views_7d"] or 0)
    outcomes = (1, 2, 3, 9, 999, 1000) if revisited else (0, 0, 0, 0, None, -1)
    # The nightly run is 50 hours after the start of the day.
    load_delay = rng.choice(
        [timedelta(hours=hours) for hours in (30, 30, 30.5, 50, 50.0001, 100)]
    )
    return feature(
        user,
        day.isoformat(),
        nine_block_segment="rare" if rng.random() < 0.004 else rng.choice(_SEGMENTS),
        sends_30d=rng.choice((None, 0, -1, 1, 4, 5, 9, 13, 22, 30, 45, 60)),
        next_7d_page_views=rng.choice(outcomes),
        next_7d_opens=random_count(),
        loaded_at=datetime(day.year, day.month, day.day) + load_delay,
        **(measures if rng.random() > 0.15 else {}),
    )


def _edge_case_dimensions(rng: random.Random, users: list[str]) -> Tables:
    users_by_key = dict(enumerate([*users, HOT_USER]))
    overrides = {
        1: {"status": "ACTIVE"},
        2: {"current_ind": 0},
        3: {"user_brand_affiliation": "test "},
        4: {"true_user_key": None},
        5: {"status": None},
        6: {"current_ind": None},
        7: {"true_user_key": 8},
    }
    accounts = [
        account(user, key, **overrides.get(key, {}))
        for key, user in users_by_key.items()
    ]
    accounts += [
        account(users[9], 9),
        account(users[10], 12),
        account(users[11], 11, status=None),
    ]
    accounts += [account(None, 20), account("no features", 21), account(users[13], 22)]

    end_dates = {14: 20240220, 15: 29991231, 16: 0, 17: None}
    start_dates = (20230101, 20240131, 20240222, None)
    subscriptions = [
        subscription(key, rng.choice(start_dates), end_dates.get(key, 99991231))
        for key in users_by_key
    ]
    subscriptions += [
        subscription(9),
        subscription(18),
        subscription(19, status="bounced"),
    ]
    subscriptions += [subscription(None), subscription(14, 20240225, 20240232)]

    rest_periods = [
        rest(12),
        rest(12),
        rest(13, "2024-02-21"),
        rest(None),
        rest(23),
        rest(23, rested=0),
    ]
    rest_periods += [
        rest(24, end="99991231"),
        rest(25, end="9999-12-31 00:00:00"),
        rest(26, None),
    ]
    rest_periods += [
        rest(27, "2024-01-31", "2024-02-20"),
        rest(28, "2024-02-25", "2024-02-01"),
    ]
    rest_periods += [
        rest(29, "2024-02-2", "2024-02-25 00:00:00"),
        rest(30, rested=None),
    ]
    return {
        "dim_user": accounts,
        "dim_subscriber_history": subscriptions,
        "dim_rested_sub_history": rest_periods,
    }


def _edge_case_mails_and_orders(rng: random.Random, users: list[str | None]) -> Tables:
    def random_timestamp() -> datetime | None:
        hours = 24 * rng.randrange(16) + rng.choice((0, 9, 24 - 1e-9))
        return (
            datetime(2024, 2, 18) + timedelta(hours=hours)
            if rng.random() < 0.98
            else None
        )

    mails = [
        {
            "mail_id": i % 2900,
            "user_uuid": rng.choice(users) if i % 3 else users[0],
            "planned_at": random_timestamp(),
            "arm": rng.choice(
                ["mailed"] * 12 + ["control"] * 3 + ["MAILED", "control ", None]
            ),
            "opted_out_at": random_timestamp() if rng.random() < 0.05 else None,
        }
        for i in range(3000)
    ]
    orders = [
        {
            "order_id": i,
            "user_uuid": rng.choice(users),
            "ordered_at": random_timestamp(),
            "gross_profit": rng.choice(
                (None, math.nan, -math.inf, -3.5, *range(1, 20))
            ),
        }
        for i in range(400)
    ]
    return {"mail_log": mails + mails[:100], "user_orders": orders}
