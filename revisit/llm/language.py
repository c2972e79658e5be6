"""Hierarchical language identification: predict the family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed character n-grams.
An SVM for two closely related languages is trained only on their texts, so it learns the few
n-grams that distinguish them. The second stage only evaluates the SVMs of the predicted family.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, combinations, islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revisit.functions.hashing import hash_to_unit_interval
from revisit.llm import texts
from revisit.llm.arrays import groups
from revisit.llm.svm import fit_svm
from revisit.llm.text_statistics import all_characters, code_points
from revisit.operators.lookup import Lookup
from revisit.sources import scratch
from revisit.sources.local import create_local_df

UNDETERMINED = "und"

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "indo-iranian": ("bn", "fa", "gu", "hi", "ku", "mr", "ne", "pa", "ps", "ur"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "semitic": ("am", "ar", "he", "mt"),
    "austronesian": ("id", "jv", "ms", "su", "tl"),
}

# Limits the size of the model, which is broadcast to every executor (32 kB per SVM).
MAX_CLASSIFIERS = 4000

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 13
_NUM_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BATCH_ROWS = 256
# Train on each full text plus excerpts of these word counts, to improve accuracy on short texts.
_EXCERPT_WORDS = (2, 5, 15)


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Linear SVMs, one ``weights`` row per pair of ``classes``; a positive margin favours the first."""

    classes: tuple[str, ...]
    weights: np.ndarray

    def play(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted class index and that class's minimum pairwise margin.

        The class with the most votes is predicted, with ties broken by minimum margin.
        """
        margins = np.full((len(features), len(self.classes), len(self.classes)), np.inf)
        first, second = np.triu_indices(len(self.classes), 1)
        margins[:, first, second] = features @ self.weights.T
        margins[:, second, first] = -margins[:, first, second]
        min_margins = margins.min(axis=2)
        predictions = np.lexsort((min_margins, (margins > 0).sum(axis=2)))[:, -1]
        return predictions, min_margins[np.arange(len(features)), predictions]


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier (``between``) and one language classifier per family (``within``)."""

    between: OneVsOneClassifier
    within: Mapping[str, OneVsOneClassifier]

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's language and score, a sigmoid of the minimum margin over both stages."""
        languages = np.full(len(features), UNDETERMINED, object)
        scores = np.zeros(len(features))
        if self.within:
            nonzero_rows = np.flatnonzero(features.any(axis=1))
            families, family_margins = self.between.play(features[nonzero_rows])
            for family, indices in groups(families):
                classifier = self.within[self.between.classes[family]]
                rows = nonzero_rows[indices]
                predictions, margins = classifier.play(features[rows])
                languages[rows] = np.array(classifier.classes, object)[predictions]
                scores[rows] = 1 / (
                    1 + np.exp(-4 * np.minimum(margins, family_margins[indices]))
                )
        return languages, scores


def fit_language_model(
    documents: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    texts_per_language: int = 1000,
    cost: float = 2.0,
) -> LanguageModel:
    """Train a model on up to ``texts_per_language`` of the ``documents`` (text, lang) per language.

    Sampling is by text hash, so the sample has no duplicates and is independent of partitioning.
    Rows with a null language or no letters are ignored; if no rows remain, the model always
    predicts ``und``. Each SVM is fitted in a separate task.
    """
    with scratch.scope(documents.sparkSession):
        sample = scratch.stage(_sample_per_language(documents, texts_per_language))
        languages = [
            row.lang
            for row in sample.select("lang").distinct().take(2 * MAX_CLASSIFIERS)
        ]
        by_family = _group_by_family(languages, families)
        language_pairs = (combinations(zip(codes), 2) for codes in by_family.values())
        class_pairs = list(
            islice(
                chain(combinations(by_family.values(), 2), *language_pairs),
                MAX_CLASSIFIERS + 1,
            )
        )
        if len(class_pairs) > MAX_CLASSIFIERS:
            raise ValueError(
                "too many machines are needed; group the languages into families"
            )
        weights = iter(_fit_pairwise_svms(sample, class_pairs, cost))

    def build_classifier(classes: Sequence[str]) -> OneVsOneClassifier:
        rows = [next(weights) for _ in combinations(classes, 2)]
        return OneVsOneClassifier(
            tuple(classes), np.array(rows, np.float32).reshape(-1, _NUM_FEATURES)
        )

    family_classifier = build_classifier(list(by_family))
    return LanguageModel(
        family_classifier,
        {family: build_classifier(codes) for family, codes in by_family.items()},
    )


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score``, which is 0.5 for a tie and nears 1 when certain.

    Reads only ``text``, without truncation, and does not shuffle. Null texts and texts with no
    letters get ``und`` with score 0. Existing columns with either name are overwritten.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(model)
    )

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predict = cloudpickle.loads(broadcast_model.value).predict
        letter_table = _build_letter_table()
        for batch in batches:
            predictions = [
                predict(_featurize_batch(batch.slice(start, _BATCH_ROWS), letter_table))
                for start in range(0, len(batch), _BATCH_ROWS)
            ]
            languages, scores = map(np.concatenate, zip(*predictions))
            columns = [pa.array(languages, pa.string()), pa.array(scores)]
            yield pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    predicted = documents.withColumn("lang_pred", predict_language(texts.text_bytes()))
    return predicted.withColumns(
        {name: F.col("lang_pred")[name] for name in ("lang_pred", "score")}
    )


def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to themselves and everything else to 0."""
    characters = all_characters()
    return characters.view(np.uint32) * np.strings.isalpha(characters)


def _featurize_text(text: str, letter_table: np.ndarray) -> np.ndarray:
    """Return a unit vector of square-rooted n-gram frequencies, or zeros if there are no letters."""
    points = letter_table[code_points(f" {text.lower()} ")]
    if not points.any():
        return np.zeros(_NUM_FEATURES, np.float32)
    points = points[
        np.concatenate([[True], (points[1:] | points[:-1]) != 0])
    ] + np.uint32(1)
    counts = np.zeros(_NUM_FEATURES, np.int64)
    hashes = np.zeros(len(points) + 1, np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + points[offset:]) * _HASH_MULTIPLIER
        counts += np.bincount(
            hashes >> np.uint32(32 - _FEATURE_BITS), minlength=_NUM_FEATURES
        )
    return np.sqrt(counts.astype(np.float32) / np.float32(counts.sum()))


def _featurize_batch(batch: pa.Array, letter_table: np.ndarray) -> np.ndarray:
    return np.array(
        [
            _featurize_text(text.as_py().decode(errors="replace"), letter_table)
            for text in batch
        ]
    )


def _sample_per_language(documents: DataFrame, sample_size: int) -> DataFrame:
    """Return up to ``sample_size`` distinct texts per language, taking the lowest hashes."""
    is_valid = F.col("lang").isNotNull() & F.col("text").cast("string").rlike(r"\p{L}")
    rows = documents.filter(is_valid).select(
        F.col("lang").cast("string"), texts.text_bytes()
    )
    rows = rows.withColumn("draw", hash_to_unit_interval(F.xxhash64("text")))
    # Pre-filter by hash so the shuffle stays small regardless of how many texts a language has.
    sample_fraction = (2 * sample_size + 50) / F.approx_count_distinct("draw")
    cutoffs = Lookup.of(
        rows.groupBy("lang").agg(sample_fraction.alias("cutoff")), ["lang"]
    )
    candidates = (
        cutoffs.attach(rows)
        .filter(F.col("draw") < F.col("cutoff"))
        .drop("cutoff")
        .distinct()
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return (
        candidates.withColumn("place", rank)
        .filter(F.col("place") <= sample_size)
        .drop("place")
    )


def _group_by_family(
    languages: Sequence[str], families: Mapping[str, Sequence[str]]
) -> dict[str, tuple[str, ...]]:
    code_to_family = {
        code: family for family, codes in families.items() for code in codes
    }
    by_family = defaultdict(tuple)
    for code in sorted(languages):
        by_family[code_to_family.get(code, code)] += (code,)
    return dict(by_family)


def _fit_pairwise_svms(
    sample: DataFrame,
    class_pairs: list[tuple[tuple[str, ...], tuple[str, ...]]],
    cost: float,
) -> list[np.ndarray]:
    """Fit SVM weights for each pair of language groups, with the first as the positive class."""

    def fit(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("draw", "ascending"), ("sign", "ascending")])
        letter_table = _build_letter_table()
        examples, labels = [], []
        for text, label in zip(rows["text"], rows["sign"].to_pylist()):
            for excerpt in _extract_excerpts(text.as_py().decode(errors="replace")):
                features = _featurize_text(excerpt, letter_table)
                indices = np.flatnonzero(features > 0).astype(np.uint16)
                examples.append((indices, features[indices]))
                labels.append(label)
        weights = fit_svm(examples, np.array(labels), _NUM_FEATURES, cost).astype(
            np.float32
        )
        return pa.table(
            {"machine": rows["machine"][:1], "weights": [weights.tobytes()]}
        )

    label_records = (
        {"machine": svm_id, "lang": code, "sign": label}
        for svm_id, pair in enumerate(class_pairs)
        for label, codes in zip((1, -1), pair)
        for code in codes
    )
    schema = {"machine": "int", "lang": "string", "sign": "int"}
    labelled = sample.join(
        F.broadcast(create_local_df(sample.sparkSession, label_records, schema)), "lang"
    )
    by_svm = labelled.repartitionById(
        max(1, len(class_pairs)), F.col("machine")
    ).groupBy("machine")
    fitted = sorted(by_svm.applyInArrow(fit, "machine int, weights binary").collect())
    return [np.frombuffer(row.weights, np.float32) for row in fitted]


def _extract_excerpts(text: str) -> list[str]:
    words = text.split()
    starts = np.linspace(0, len(words), len(_EXCERPT_WORDS) + 2, dtype=int)[1:-1]
    excerpts = (
        words[start : start + length] for start, length in zip(starts, _EXCERPT_WORDS)
    )
    return [text, *map(" ".join, excerpts)]
