import random

import numpy as np
import pytest

from revisit import settings
from revisit.llm import quality, queries
from revisit.llm.quality import (
    FourierMap,
    KernelParams,
    drop_low_quality,
    fit_quality_model,
    fit_isotonic,
    with_quality,
)
from revisit.llm.text_statistics import STATISTICS, character_classes, statistics
from tests.compare import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    row_counts,
    documents,
    make_df,
    in_fold,
    random_text,
    read_table_rows,
)
from tests.runs import TIGHT_LIMITS

LABELS = "doc_id long, quality int"


def corrupt_text(rng: random.Random, text: str) -> str:
    """Return a synthetic low-quality variant of ``text``."""
    words = text.split()
    return rng.choice(
        [text.upper(), " ### ".join(words), " ".join(words[:3] * len(words))]
    )


def corpus(seed: int, count: int) -> list[tuple[int, str]]:
    """Generate ``count`` documents, corrupting every fourth one."""
    rng = random.Random(seed)
    texts = (random_text(rng, rng.randint(20, 300)) for _ in range(count))
    return [
        (n, text if n % 4 else corrupt_text(rng, text)) for n, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 4 > 0)) for n in range(200)]
    labels += [(1, 1), (2, None), (3, 7), (None, 0), (999, 0)]
    return fit_quality_model(
        documents(spark, corpus(0, 220)), make_df(spark, labels, LABELS)
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(30, 5))
    features = FourierMap.draw(
        np.zeros(5), np.ones(5), KernelParams(20_000, bandwidth=2)
    )(points)
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    np.testing.assert_allclose(
        features @ features.T, np.exp(-squared_distances / 8), atol=0.03
    )


def test_aggregated_normal_equations_give_global_ridge_solution(model):
    classes = character_classes()
    features = model.fourier(
        np.array([statistics(text, classes) for _, text in corpus(0, 200)])
    )
    residuals = model.prior + features @ model.weights - (np.arange(200) % 4 > 0)
    np.testing.assert_allclose(
        features.T @ residuals, -KernelParams.penalty * model.weights, atol=1e-9
    )


def test_multi_stage_aggregation_gives_same_model(spark, model, monkeypatch):
    monkeypatch.setattr(quality, "_MATRICES_AT_ONCE", 2)
    labels_df = make_df(spark, [(n, int(n % 4 > 0)) for n in range(200)], LABELS)
    refitted_model = fit_quality_model(
        documents(spark, corpus(0, 220), parts=7), labels_df
    )
    np.testing.assert_allclose(refitted_model.weights, model.weights, atol=1e-9)


def test_labels_above_broadcast_threshold_give_same_model(spark, model):
    labels_df = make_df(spark, [(n, int(n % 4 > 0)) for n in range(200)], LABELS)
    with settings.overridden(spark, TIGHT_LIMITS):
        refitted_model = fit_quality_model(
            documents(spark, corpus(0, 220), parts=5), labels_df
        )
    np.testing.assert_allclose(refitted_model.weights, model.weights, atol=1e-8)


def test_isotonic_calibration_pools_adjacent_violators():
    knots, levels = fit_isotonic(
        [(0.3, 0.0, 3), (0.1, 0.0, 5), (0.2, 1.0, 1), (0.9, 1.0, 2)]
    )
    assert list(zip(knots, levels)) == [(0.1, 0), (0.2, 0.25), (0.3, 0.25), (0.9, 1)]


def test_drops_unseen_low_quality_rows_and_preserves_clean_rows(spark, model):
    unseen_rows = corpus(1, 100)
    clean_rows = [row for row in unseen_rows if row[0] % 4]
    assert row_counts(
        drop_low_quality(documents(spark, unseen_rows), model)
    ) == row_counts(documents(spark, clean_rows))


def test_scores_all_edge_case_rows(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "one"),
        (None, "one"),
        (50, random_text(random.Random(2), 99_999)),
    ]
    scored = with_quality(documents(spark, rows), model).collect()
    assert len(scored) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scored
    )
    score_by_text = {row.text: row.score for row in scored}
    assert score_by_text[None] == pytest.approx(score_by_text[""])


def test_statistics_do_not_truncate_long_texts():
    classes = character_classes()
    text = random_text(random.Random(3), 50_000)
    symbol_index = STATISTICS.index("symbol_share")
    assert (
        statistics(text, classes)[symbol_index]
        == 0
        < statistics(f"{text} #", classes)[symbol_index]
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1), ([(0, 0), (1, 0)], 0), ([(1, 1)], 1)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    df = documents(spark, corpus(0, 6))
    fitted_model = fit_quality_model(df, make_df(spark, labels, LABELS))
    assert {row.score for row in with_quality(df, fitted_model).collect()} == {score}


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        with_quality(
            empty_df, fit_quality_model(empty_df, make_df(spark, [], LABELS))
        ).collect()
        == []
    )


def test_query_predicts_held_out_labels_without_shuffle(spark, folders):
    scored_df = queries.quality_scores(spark, folders["larger"])
    assert "Exchange" not in get_physical_plan(scored_df)
    rows_by_id = {row.doc_id: row for row in scored_df.collect()}
    assert all(row.held_out == in_fold(doc_id, 4) for doc_id, row in rows_by_id.items())
    held_out = [
        label
        for label in read_table_rows(folders["larger"], "labels")
        if in_fold(label["doc_id"], 4)
    ]
    assert (
        np.mean(
            [
                rows_by_id[label["doc_id"]].predicted == label["quality"]
                for label in held_out
            ]
        )
        > 0.97
    )
