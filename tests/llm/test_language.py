import random

import numpy as np
import pytest

from revisit.llm import queries
from revisit.llm.language import fit_language_model, with_language
from revisit.llm.svm import fit_svm
from tests.llm.corpora import documents, make_df, in_fold, random_text, read_table_rows

SCHEMA = "text string, lang string"

# Synthetic languages. Those in the same family differ by a single syllable.
SYLLABLES = {
    "da": "sk hv en et ik ø".split(),
    "nb": "sk hv en et ik kj".split(),
    "sv": "sk hv en et ik ä".split(),
    "es": "la os ar de qu ñ".split(),
    "pt": "la os ar de qu ão".split(),
    "zz": "中 文 字".split(),
}


def corpus(seed: int, count: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    return [
        (random_text(rng, 40, syllables), lang)
        for lang, syllables in [*SYLLABLES.items()] * count
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = corpus(0, 30)
    rows += [rows[0]] * 100 + [(None, "xx"), ("123", "xx"), ("unlabelled", None)]
    return fit_language_model(make_df(spark, rows, SCHEMA), texts_per_language=20)


def test_svm_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(200, 6)) / 3
    labels = np.sign(points[:, 0] + rng.normal(size=200) / 6)
    weights = fit_svm([(np.arange(6), point) for point in points], labels, 6, cost=1)
    losses = np.maximum(0, 1 - labels * (points @ weights))
    active = points[losses > 0]
    expected = np.linalg.solve(
        np.eye(6) / 2 + active.T @ active, active.T @ labels[losses > 0]
    )
    np.testing.assert_allclose(weights, expected, atol=0.03)


def test_svms_are_trained_only_between_families_and_within_each_family(model):
    assert sorted(model.between.classes) == ["germanic", "romance", "zz"]
    svm_counts = {
        family: len(classifier.weights) for family, classifier in model.within.items()
    }
    assert svm_counts == {"germanic": 3, "romance": 1, "zz": 0}


def test_distinguishes_related_languages_on_unseen_texts(spark, model):
    rows = with_language(make_df(spark, corpus(1, 20), SCHEMA), model).collect()
    assert all(row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in rows)


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(2)
    long_text = f"{random_text(rng, 2000, SYLLABLES['sv'])} {random_text(rng, 100_000, SYLLABLES['pt'])}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ½ _!"),
        (4, "文"),
        (4, "文"),
        (None, "ÑOSÑ"),
        (5, long_text),
    ]
    actual = with_language(documents(spark, rows), model).collect()
    assert len(actual) == len(rows)
    predictions = {row.doc_id: row.lang_pred for row in actual if row.score}
    assert predictions == {4: "zz", None: "es", 5: "pt"}
    assert {row.lang_pred for row in actual if not row.score} == {"und"}


def test_training_sample_is_independent_of_row_order_and_partitioning(spark, model):
    refitted_model = fit_language_model(
        make_df(spark, corpus(0, 30)[::-1], SCHEMA, 5), texts_per_language=20
    )
    np.testing.assert_array_equal(refitted_model.between.weights, model.between.weights)


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([("abc", "en")], ("en", 1))]
)
def test_prediction_is_constant_with_fewer_than_two_languages(spark, rows, expected):
    fitted_model = fit_language_model(make_df(spark, rows, SCHEMA))
    result_df = with_language(documents(spark, [(1, "text")]), fitted_model)
    assert result_df.select("lang_pred", "score").collect() == [expected]
    assert with_language(documents(spark, []), fitted_model).collect() == []


def test_query_predicts_language_of_held_out_texts(spark, folders):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_table_rows(folders["larger"], "documents")
    }
    rows = queries.languages(spark, folders["larger"]).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: in_fold(n, 4) for n in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )
