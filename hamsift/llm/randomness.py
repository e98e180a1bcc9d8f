"""Statistical tests of whether a token is uniformly random over its encoding's alphabet."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

# Maps a character to its class: vowel or consonant of either case, digit, or punctuation.
_CHAR_CLASSES = str.maketrans(
    dict.fromkeys(ascii_lowercase, "b")
    | dict.fromkeys(ascii_uppercase, "B")
    | dict.fromkeys("aeiou", "a")
    | dict.fromkeys("AEIOU", "A")
    | dict.fromkeys(digits, "0")
    | dict.fromkeys("+-/_", "+")
)
_CHAR_CLASS_WEIGHT = 3


@dataclass(frozen=True)
class Encoding:
    """An alphabet, with a function that formats a word as it would appear in a non-secret token."""

    name: str
    alphabet: str
    spelled: Callable[[str], str]

    @cached_property
    def values(self) -> dict[str, float]:
        """Each symbol's index in the alphabet, standardised to mean 0 and variance 1."""
        size = len(self.alphabet)
        std_dev = math.sqrt((size * size - 1) / 12)
        return {c: (i - (size - 1) / 2) / std_dev for i, c in enumerate(self.alphabet)}

    def decoy(self, words: Iterable[str], length: int) -> str:
        """Build a non-secret token of the given length from the infinite iterable ``words``."""
        parts, remaining = [], length
        for word in words:
            parts.append(self.spelled(word))
            remaining -= len(parts[-1])
            if remaining <= 0:
                break
        return "".join(parts)[:length]


def _hex(word: str) -> str:
    return word.encode().hex()


def _upper_hex(word: str) -> str:
    return _hex(word).upper()


_LETTERS = ascii_uppercase + ascii_lowercase

# Ordered by alphabet size, smallest first.
ENCODINGS = (
    Encoding("base16", digits + "abcdef", _hex),
    Encoding("base16", digits + "ABCDEF", _upper_hex),
    Encoding("base32", "234567" + ascii_uppercase, str.upper),
    Encoding("base32", "234567" + ascii_lowercase, str.lower),
    Encoding("base36", digits + ascii_uppercase, str.upper),
    Encoding("base36", digits + ascii_lowercase, str.lower),
    Encoding("base62", digits + _LETTERS, str.capitalize),
    Encoding("base64", "+/" + digits + _LETTERS, str.capitalize),
    Encoding("base64", "-_" + digits + _LETTERS, str.capitalize),
)


def infer_encoding(token: str) -> Encoding | None:
    """Return the encoding with the smallest alphabet that covers the token, or None."""
    symbols = set(token)
    return next(
        (encoding for encoding in ENCODINGS if symbols <= encoding.values.keys()), None
    )


def _two_sided_p_value(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def uniformity_p_value(token: str, alphabet: str) -> float:
    """Return the chi-squared p-value of the token's symbol frequencies against the alphabet's.

    The tail probability uses the Wilson-Hilferty cube-root approximation.
    """
    alphabet_counts = Counter(alphabet)
    length = len(token)
    sum_squares = sum(
        count * count / alphabet_counts[symbol]
        for symbol, count in Counter(token).items()
    )
    statistic = max(sum_squares * len(alphabet) / length - length, 0)
    dof = len(alphabet_counts) - 1
    variance = 2 / (9 * dof)
    z = ((statistic / dof) ** (1 / 3) - 1 + variance) / math.sqrt(variance)
    return math.erfc(z / math.sqrt(2)) / 2


def runs(values: Sequence[float]) -> float:
    """Return the p-value of a runs test on the lower and upper halves of the alphabet."""
    n_sign_changes = sum(a * b < 0 for a, b in pairwise(values))
    n_pairs = len(values) - 1
    return _two_sided_p_value((2 * n_sign_changes - n_pairs) / math.sqrt(n_pairs))


def serial_correlation_p_value(values: Sequence[float]) -> float:
    """Return the p-value of the lag-1 autocorrelation of the standardised values."""
    return _two_sided_p_value(
        sum(a * b for a, b in pairwise(values)) / math.sqrt(len(values) - 1)
    )


def _fisher_tail_probability(statistic: float) -> float:
    """Return the probability that three uniform p-values have ``sum(-log(p)) > statistic``."""
    return math.exp(-statistic) * (1 + statistic + statistic * statistic / 2)


def randomness_p_value(token: str, encoding: Encoding) -> float:
    """Combine all tests into one p-value: roughly uniform for random keys, near zero for words.

    Uses the weighted Fisher's method (Good, 1955). Character-class uniformity has the highest
    weight because a short token gives far more observations per class than per symbol.
    """
    values = [encoding.values[symbol] for symbol in token]
    class_p = uniformity_p_value(
        token.translate(_CHAR_CLASSES), encoding.alphabet.translate(_CHAR_CLASSES)
    )
    p_product = (
        uniformity_p_value(token, encoding.alphabet)
        * runs(values)
        * serial_correlation_p_value(values)
    )
    statistic = -math.log(max(class_p**_CHAR_CLASS_WEIGHT * p_product, 1e-300))
    scale = 1 - 1 / _CHAR_CLASS_WEIGHT
    class_term = math.exp(-statistic / _CHAR_CLASS_WEIGHT) * (
        1 - _fisher_tail_probability(statistic * scale)
    )
    return _fisher_tail_probability(statistic) + class_term / scale**3
