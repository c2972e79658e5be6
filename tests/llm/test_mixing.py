import random
from collections import Counter
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from revisit.llm import queries
from revisit.llm.apportionment import allocate_capped_shares, sainte_lague
from revisit.llm.mixing import MixConfig, mix, plan_mix
from tests.llm.corpora import EDGE_CASE_TEXTS, row_counts, make_df, read_table_rows

SCHEMA = "doc_id long, text string, source string"
SHARDED_RECIPE = replace(queries.MIX_CONFIG, shard_words=20_000)


def corpus() -> list[tuple]:
    rng = random.Random(0)
    sources = ["hot"] * 10 + ["B", "a", "", "é", "\U0001f642", "\uffee", None]
    rows = [(n, "w " * rng.randint(1, 300), rng.choice(sources)) for n in range(700)]
    rows += [(1000 + n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *rows,
        *rows[:3],
        (None, "a b", "a"),
        (2000, "w " * 30_000, "B"),
        (2001, None, "void"),
    ]


def assert_matches_recipe(plan: list, rows: list[tuple]) -> None:
    doc_sizes = [
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, source in rows
    ]
    assert Counter((row.doc_id, row.size, row.source) for row in plan) == Counter(
        doc_sizes
    )
    sizes, sampled_words = Counter(), Counter()
    for row in plan:
        assert 0 <= row.taken <= 2 * row.size
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    low, high = 0.0, 2.0 * sizes.total()
    for _ in range(100):
        scale = (low + high) / 2
        targets = {
            source: min(scale * weights[source], 2 * sizes[source]) for source in sizes
        }
        low, high = (
            (scale, high)
            if sum(targets.values()) < 1.5 * sizes.total()
            else (low, scale)
        )
    for row in plan:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
    assert dict(sampled_words) == pytest.approx(targets, rel=0.01, abs=1)


@given(
    st.lists(st.integers(0, 50), min_size=1, max_size=8).filter(any), st.integers(0, 80)
)
def test_sainte_lague_matches_sequential_highest_quotient_allocation(votes, seats):
    allocated = [0] * len(votes)
    for _ in range(seats):
        allocated[
            max(
                range(len(votes)),
                key=lambda i: Fraction(votes[i], 2 * allocated[i] + 1),
            )
        ] += 1
    assert sainte_lague(np.array(votes), seats).tolist() == allocated


def test_excess_is_redistributed_until_no_share_exceeds_its_cap():
    shares = allocate_capped_shares(
        100, np.array([5, 2, 1, 0]), np.array([10, 50, 90, 90])
    )
    assert shares.tolist() == [10, 50, 40, 0]


def test_sources_reach_targets_regardless_of_row_order_and_partitioning(
    spark, any_limits
):
    rows = corpus()
    plan_df = plan_mix(make_df(spark, rows, SCHEMA), SHARDED_RECIPE)
    assert_matches_recipe(plan_df.collect(), rows)
    assert row_counts(
        plan_mix(make_df(spark, rows[::-1], SCHEMA, parts=7), SHARDED_RECIPE)
    ) == row_counts(plan_df)


def test_mix_replicates_rows_as_planned_and_depends_on_seed(spark):
    df = make_df(spark, corpus()[:700], SCHEMA)
    config = replace(SHARDED_RECIPE, budget=1)
    copies = dict(plan_mix(df, config).select("doc_id", "copies").collect())
    assert set(copies.values()) == {0, 1, 2}
    mixed_counts = row_counts(mix(df, config))
    assert mixed_counts == +Counter({row: copies[row[0]] for row in row_counts(df)})
    assert mixed_counts != row_counts(mix(df, replace(config, seed=1)))


def test_source_without_weight_is_not_sampled(spark):
    df = make_df(spark, [(1, "a b", None), (2, "c d", "other")], SCHEMA)
    plan_df = plan_mix(df, MixConfig({None: 1}, max_repeats=3)).select(
        "doc_id", "taken"
    )
    assert sorted(plan_df.collect()) == [(1, 4), (2, 0)]


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_samples_nothing_from_empty_input_or_null_text(spark, rows):
    plan_df = plan_mix(make_df(spark, rows, SCHEMA), SHARDED_RECIPE)
    assert plan_df.collect() == [(1, 0, 0, 0.0, 0, None, 0)] * len(rows)


def test_query_matches_mix_config(spark, folders):
    records = read_table_rows(folders["larger"], "documents")
    rows = [(row["doc_id"], row["text"], row["source"]) for row in records]
    assert_matches_recipe(queries.source_mix(spark, folders["larger"]).collect(), rows)
