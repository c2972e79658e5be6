"""Language-independent text statistics used as features by the quality classifier."""

from collections import Counter
from itertools import pairwise
from operator import eq

import numpy as np

_CHARACTER_CLASSES = (
    "symbol",
    "letter",
    "capital",
    "digit",
    "space",
    "newline",
    "punctuation",
)
_PUNCTUATION = ".,;:?'\"-()’“”。、，"

STATISTICS = (
    *(f"{name}_share" for name in _CHARACTER_CLASSES),
    "repeated_word_share",
    "commonest_word_share",
    "doubled_word_share",
    "repeated_pair_share",
    "repeated_line_share",
    "impure_word_share",
    "log_word_length",
    "log_words",
)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def all_characters() -> np.ndarray:
    """Return every Unicode code point as a single-character string."""
    return np.arange(0x110000, dtype=np.uint32).view("U1")


def character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class index."""
    characters = all_characters()
    char_classes = np.zeros(len(characters), np.uint8)
    selectors = {
        "letter": np.strings.isalpha(characters),
        "capital": np.strings.isupper(characters),
        "digit": np.strings.isdigit(characters),
        "space": np.strings.isspace(characters),
        "newline": code_points("\n"),
        "punctuation": code_points(_PUNCTUATION),
    }
    for name, selector in selectors.items():
        char_classes[selector] = _CHARACTER_CLASSES.index(name)
    return char_classes


def statistics(text: str, char_classes: np.ndarray) -> np.ndarray:
    """Compute the features listed in ``STATISTICS``. Returns all zeros for empty text.

    Ratios are square-root transformed so that common character classes do not dominate rare ones.
    """
    class_counts = np.bincount(
        char_classes[code_points(text)], minlength=len(_CHARACTER_CLASSES)
    )
    words = text.lower().split()
    lines = list(filter(None, text.splitlines()))
    word_counts = Counter(words)
    n_words = max(1, len(words))
    ratios = (
        *(class_counts / max(1, len(text))),
        (len(words) - len(word_counts)) / n_words,
        (max(word_counts.values(), default=1) - 1) / n_words,
        sum(map(eq, words, words[1:])) / n_words,
        (n_words - 1 - len(set(pairwise(words)))) / n_words,
        (len(lines) - len(set(lines))) / max(1, len(lines)),
        (len(words) - sum(map(str.isalpha, words))) / n_words,
    )
    length_features = (sum(map(len, words)) / n_words, len(words))
    return np.concatenate([np.sqrt(ratios), np.log1p(length_features)])
