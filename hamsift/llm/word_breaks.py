r"""Vectorised pre-tokenisation for byte-level BPE: find word boundaries in a batch of texts.

The result matches ``BARE_WORD_PATTERN`` or the standard pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

but is computed by comparing adjacent character classes, without a Python object per word.
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import regex

from hamsift.llm.batches import SPACE

# Pattern for vocabularies that drop whitespace and split numbers into single digits.
BARE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _LETTER, _NUMBER, _WHITE = range(4)

# Letters and numbers added after Unicode 16.0. The tokenizers library treats them as symbols.
_NEWER_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479
"""


@cache
def _char_class_table() -> np.ndarray:
    table = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    all_chars = (
        np.arange(len(table), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_WHITE, r"\s+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            table[match.start() : match.end()] = char_class
    for bounds in (span.split("-") for span in _NEWER_CODE_POINTS.split()):
        table[int(bounds[0], 16) : int(bounds[-1], 16) + 1] = _OTHER
    return table


def _find_class_boundaries(
    classes: np.ndarray, text_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return padded masks of positions that start a character class run and that continue a text."""
    continues_text = np.ones(len(classes) + 3, bool)
    continues_text[text_starts] = continues_text[len(classes) :] = False
    is_start = ~continues_text
    is_start[1 : len(classes)] |= classes[1:] != classes[:-1]
    return is_start, continues_text


def _apply_contractions(
    code_points: np.ndarray, is_start: np.ndarray, continues_text: np.ndarray
) -> np.ndarray:
    apostrophes = np.flatnonzero(
        is_start[: len(code_points)] & (code_points == ord("'"))
    )
    for suffix in _CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(suffix, 1):
            positions = positions[continues_text[positions + offset]]
            positions = positions[code_points[positions + offset] == ord(letter)]
        is_start[positions + 1] = False
        is_start[positions + 1 + len(suffix)] = True
    return is_start[: len(code_points)]


def word_starts(code_points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return a mask of the code points that start a word in the concatenated texts."""
    classes = _char_class_table().take(code_points)
    is_start, continues_text = _find_class_boundaries(classes, text_starts)

    # Split off the last whitespace character before a word; a plain space becomes the word's prefix.
    is_whitespace = classes == _WHITE
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & continues_text[1 : len(code_points)]
    )
    is_start[last_whitespace] = True
    is_start[last_whitespace[code_points[last_whitespace] == SPACE] + 1] = False
    return _apply_contractions(code_points, is_start, continues_text)


def bare_word_starts(
    code_points: np.ndarray, text_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of code points that start a ``BARE_WORD_PATTERN`` match and that are in one."""
    classes = _char_class_table().take(code_points)
    is_start, continues_text = _find_class_boundaries(classes, text_starts)
    in_word = classes != _WHITE
    return (
        _apply_contractions(code_points, is_start, continues_text)
        | (classes == _NUMBER)
    ) & in_word, in_word
