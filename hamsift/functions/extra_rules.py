"""Text rules that a regex or word list cannot express. These also serve as custom rule examples."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from itertools import groupby

from hamsift.functions.detectors import Detector, any_of, currency_detector
from hamsift.functions.rules import piece_rule, tokenizer_rule
from hamsift.settings import DEFAULTS

LETTER_RUNS, LUHN = "letter_runs", "luhn"

_LETTERS_AND_NUMERALS = re.compile(r"[^\W\d_]+")
# Maps each digit d to the digit sum of 2 * d.
_LUHN_DOUBLED_DIGITS = str.maketrans("0123456789", "0246813579")


@tokenizer_rule(LETTER_RUNS)
def letter_runs(text: str) -> Iterator[str]:
    """Yield lowercase letter sequences, NFKC-normalized to undo obfuscation such as ＦＲＥＥ."""
    for token in _LETTERS_AND_NUMERALS.findall(
        unicodedata.normalize("NFKC", text).lower()
    ):
        if token.isalpha():
            yield token
        else:
            yield from (
                "".join(chars)
                for is_alpha, chars in groupby(token, str.isalpha)
                if is_alpha
            )


@piece_rule(LUHN)
def passes_luhn(piece: str) -> bool:
    """Return whether a token is three or more ASCII digits with a valid Luhn checksum."""
    if len(piece) < 3 or not (piece.isascii() and piece.isdigit()):
        return False
    return (
        sum(map(int, piece[::-2] + piece[-2::-2].translate(_LUHN_DOUBLED_DIGITS))) % 10
        == 0
    )


def checksum_detectors(
    currencies: str = DEFAULTS.currencies,
) -> tuple[Detector, Detector]:
    checksum = Detector("[CHECKSUM]", rules=[LUHN])
    currency = currency_detector("[CURRENCY]", currencies)
    return checksum, any_of("[CURRENCY_OR_CHECKSUM]", currency, checksum)
