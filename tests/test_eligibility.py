"""Tests for the mailing eligibility rules, using cases small enough to verify by hand."""

import pytest

from revisit.operators import eligibility
from revisit.reports.audience import suppressed_accounts
from revisit.sources.warehouse import Warehouse
from tests.tables import account, rest, subscription, write_warehouse

ACCOUNTS = [
    account("plain", 1),
    account("doubled", 2),
    account("doubled", 2),
    account("rested", 3),
    account("merged", 3),
    account("merged", 1),
    account("rest is over", 4),
    account("unsubscribed", 5),
    account("no person", None),
    account("old version", 1, current_ind=0),
    account("upper case", 1, status="ACTIVE"),
    account("other brand", 1, user_brand_affiliation="other"),
    account(None, 1),
]


@pytest.fixture(scope="module")
def dimensions(spark, tmp_path_factory):
    open_subscriptions = [subscription(key) for key in (1, 2, 2, 2, 3, 4, None)]
    tables = {
        "dim_user": ACCOUNTS,
        "dim_subscriber_history": [*open_subscriptions, subscription(5, end=20240101)],
        "dim_rested_sub_history": [
            rest(3),
            rest(3),
            rest(None),
            rest(4, end="2024-01-01"),
        ],
    }
    return Warehouse(
        spark, write_warehouse(tmp_path_factory.mktemp("rules"), tables)
    ).dimensions()


def test_duplicate_open_records_fan_out_and_null_key_rest_period_is_ignored(dimensions):
    copies_by_user = dict(eligibility.audience(dimensions).table.collect())
    assert copies_by_user == {"plain": 1, "doubled": 6, "merged": 1, "rest is over": 1}


def test_suppression_reason_is_first_failed_rule(dimensions):
    assert dict(suppressed_accounts(dimensions).collect()) == {
        "rested": "rested",
        "unsubscribed": "not_subscribed",
        "no person": "not_subscribed",
        "old version": "no_current_record",
        "upper case": "not_active",
        "other brand": "other_brand",
    }
