"""Statistical tests for whether a string is uniformly random over its encoding's alphabet."""

import math
from collections import Counter
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from cartilha.llm import chi_square

# Encodings ordered by increasing alphabet size, each with its character classes.
ENCODINGS = (
    ("hex", (digits, "abcdef")),
    ("hex", (digits, "ABCDEF")),
    ("base32", ("234567", ascii_uppercase)),
    ("base32", ("234567", ascii_lowercase)),
    ("base36", (digits, ascii_uppercase)),
    ("base36", (digits, ascii_lowercase)),
    ("base62", (digits, ascii_uppercase, ascii_lowercase)),
    ("base64", ("+/", digits, ascii_uppercase, ascii_lowercase)),
)
_FROM_URL_SAFE = str.maketrans("-_", "+/")


class RandomnessPValues(NamedTuple):
    """The p-value of each test under the null hypothesis that the string is random."""

    symbols: float
    classes: float
    runs: float
    serial: float

    @property
    def combined(self) -> float:
        """The combined p-value by Simes's method, which allows for correlated tests."""
        return min(len(self) * p / rank for rank, p in enumerate(sorted(self), 1))


def run_randomness_tests(token: str) -> tuple[str, RandomnessPValues]:
    """Return the encoding and p-values for a token of two or more letters, digits or `+/-_`."""
    token = token.translate(_FROM_URL_SAFE)
    counts, length = Counter(token), len(token)
    encoding, classes = _infer_encoding(set(counts))
    alphabet = "".join(classes)
    alphabet_size = len(alphabet)

    def uniformity_p_value(bins) -> float:
        sum_sq = sum(sum(counts[c] for c in chars) ** 2 / len(chars) for chars in bins)
        return chi_square.survival_function(
            sum_sq * alphabet_size / length - length, len(bins) - 1
        )

    adjacent_pairs = list(
        pairwise(alphabet.index(c) - (alphabet_size - 1) / 2 for c in token)
    )
    # A run ends when a pair crosses the alphabet's midpoint, as half should in a random string.
    crossings = sum(a * b < 0 for a, b in adjacent_pairs)
    covariance = sum(a * b for a, b in adjacent_pairs) / ((alphabet_size**2 - 1) / 12)
    runs_p, serial_p = (
        math.erfc(abs(statistic) / math.sqrt(2 * len(adjacent_pairs)))
        for statistic in (2 * crossings - len(adjacent_pairs), covariance)
    )
    return encoding, RandomnessPValues(
        uniformity_p_value(alphabet), uniformity_p_value(classes), runs_p, serial_p
    )


def _infer_encoding(characters: set[str]) -> tuple[str, tuple[str, ...]]:
    """Return the matching encoding with the smallest alphabet.

    Single-case encodings match only if both digits and letters are present. A plain word or
    number therefore falls through to a larger alphabet, where it fails the randomness tests.
    """
    for name, classes in ENCODINGS:
        is_eligible = len(classes) > 2 or all(
            characters.intersection(chars) for chars in classes
        )
        if is_eligible and characters.issubset("".join(classes)):
            return name, classes
    raise ValueError("The string is in no known encoding")
