import math

import pytest
from pyspark.sql import functions as F

from revisit.operators import sampling
from tests.compare import assert_same_rows, stated
from tests.runs import parametrize_runs

NUM_ROWS = 60_000


@pytest.fixture(scope="module")
def rows(spark):
    """Return rows with a unique ``id``, a third of which belong to a single user."""
    user_expr = "if(id % 3 = 0, 'hot', string(id div 30)) AS user_uuid"
    return spark.range(NUM_ROWS).selectExpr("id", user_expr, "int(id % 2) AS label")


def assert_share(count: int, total: int, prob: float) -> None:
    assert count / total == pytest.approx(
        prob, abs=4 * math.sqrt(prob * (1 - prob) / total)
    )


def test_rows_of_same_user_are_sampled_independently(rows):
    sample_pdf = sampling.sample(rows).toArrow().to_pandas()
    assert_share(len(sample_pdf), NUM_ROWS, 0.01)
    assert_share((sample_pdf.user_uuid == "hot").sum(), NUM_ROWS // 3, 0.01)
    assert_share(sample_pdf.label.sum(), NUM_ROWS // 2, 0.01)


def test_sampling_depends_on_seed_but_not_on_partitioning(rows):
    def draw_sample(df, seed):
        return sampling.with_subset(sampling.sample(df, 0.1, seed), seed=seed).toArrow()

    assert_same_rows(
        draw_sample(rows, 1),
        draw_sample(rows.repartition(5).sortWithinPartitions("label"), 1),
    )
    assert set(draw_sample(rows, 1)["id"].to_pylist()) != set(
        draw_sample(rows, 2)["id"].to_pylist()
    )


def test_split_is_independent_of_sampling(rows):
    split_df = sampling.with_subset(sampling.sample(rows, 0.2))
    sizes = dict(split_df.groupBy("subset").count().collect())
    assert_share(sizes["train"], sum(sizes.values()), 0.7)


def test_fold_sizes_are_approximately_equal(rows):
    sizes = dict(sampling.with_fold(rows, 3).groupBy("fold").count().collect())
    assert sizes.keys() == {0, 1, 2}
    for size in sizes.values():
        assert_share(size, NUM_ROWS, 1 / 3)


def test_rows_differing_only_in_null_position_are_split_independently(spark):
    pairs_df = spark.range(2000).selectExpr("stack(2, id, NULL, NULL, id) AS (a, b)")
    by_pair = sampling.with_subset(pairs_df, 0.5).groupBy(F.coalesce("a", "b"))
    split_pairs_df = by_pair.agg(F.count_distinct("subset").alias("sides")).where(
        "sides = 2"
    )
    assert_share(split_pairs_df.count(), 2000, 0.5)


def test_shuffle_positions_are_a_random_permutation(rows, any_limits):
    duplicates_df = rows.where(f"id < {NUM_ROWS // 2}").selectExpr("0", "'hot'", "0")
    shuffled_pdf = (
        sampling.with_shuffle_position(rows.union(duplicates_df)).toArrow().to_pandas()
    )
    assert sorted(shuffled_pdf.shuffle_position) == list(
        range(1, NUM_ROWS * 3 // 2 + 1)
    )
    assert_share(
        (shuffled_pdf.query("shuffle_position <= 3000").id == 0).sum(), 3000, 1 / 3
    )
    assert abs(shuffled_pdf.shuffle_position.corr(shuffled_pdf.id)) < 4 / math.sqrt(
        NUM_ROWS
    )


def test_rejects_out_of_range_sample_rate(rows):
    with pytest.raises(ValueError, match="between 0 and 1"):
        sampling.sample(rows, 1.5)


@parametrize_runs("train_holdout_split", on=("sample", "awkward", "empty"))
def test_split_preserves_input_rows(run):
    assert_same_rows(
        run.table.drop_columns("subset"), stated(run.folder, "training_cohort")
    )


@parametrize_runs("training_sample", on=("larger", "learnable"))
def test_sample_is_a_subset_of_training_cohort(run):
    cohort_pdf = run.stated("training_cohort")
    sample_pdf = run.rows
    assert sorted(sample_pdf.pop("shuffle_position")) == list(
        range(1, len(sample_pdf) + 1)
    )
    assert set(sample_pdf.itertuples(index=False)) <= set(
        cohort_pdf.itertuples(index=False)
    )
    assert_share(len(sample_pdf), len(cohort_pdf), 0.01)
