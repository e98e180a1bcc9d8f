"""Batch pre-tokenization: split texts into the pre-tokens that BPE encodes independently."""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Callable, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hamsift.llm.batches import code_points, lengths_to_offsets
from hamsift.llm.piece_models import SPACE_MARK
from hamsift.llm.word_breaks import BARE_WORD_PATTERN, bare_word_starts, word_starts

# Combining marks added after Unicode 9.0. The tokenizers library never reorders or composes them.
_NEWER_COMBINING_MARKS = """
    7FD 898-89F 8CA-8D3 9FE C3C D3B-D3C EBA 1715 1ABF-1ACE 1DF6-1DFA A82C 10D24-10D27 10EAB-10EAC
    10EFD-10EFF 10F46-10F50 10F82-10F85 11070 1133B 1145E 11839-1183A 11930 1193D-1193E 11943 119E0
    11A34 11A47 11A99 11D42 11D44-11D45 11D97 11F41-11F42 16FF0-16FF1 1E08F 1E130-1E136 1E2AE
    1E2EC-1E2EF 1E4EC-1E4EF
"""
# Uppercase ranges newer than Python's Unicode tables, as (first, last, lowercase of first).
_NEWER_CASE_MAPPINGS = (
    (0x1C89, 0x1C89, 0x1C8A),
    (0xA7CB, 0xA7CB, 0x0264),
    (0xA7CC, 0xA7CC, 0xA7CD),
    (0xA7CE, 0xA7CE, 0xA7CF),
    (0xA7D2, 0xA7D2, 0xA7D3),
    (0xA7D4, 0xA7D4, 0xA7D5),
    (0xA7DA, 0xA7DA, 0xA7DB),
    (0xA7DC, 0xA7DC, 0x019B),
    (0x10D50, 0x10D65, 0x10D70),
    (0x16EA0, 0x16EB8, 0x16EBB),
)

# The tokenizer config steps that identify each supported pre-tokenizer.
_LOWERCASE_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": BARE_WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]
_BYTE_LEVEL_STEPS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
]


class PreTokens(NamedTuple):
    """Text ``i`` consists of the UTF-8 strings ``words[offsets[i]:offsets[i + 1]]``."""

    words: pa.LargeBinaryArray
    offsets: np.ndarray


@cache
def _newer_mark_pattern() -> re.Pattern[str]:
    char_ranges = re.sub(
        r"\w+", lambda match: chr(int(match[0], 16)), _NEWER_COMBINING_MARKS
    )
    return re.compile(f"([{''.join(char_ranges.split())}])")


def _normalize_nfc(text: str) -> str:
    if unicodedata.is_normalized("NFC", text):
        return text
    return "".join(
        unicodedata.normalize("NFC", part) for part in _newer_mark_pattern().split(text)
    )


@cache
def _lowercase_table() -> np.ndarray:
    characters = map(chr, range(sys.maxunicode + 1))
    table = np.fromiter((ord(character.lower()[0]) for character in characters), "<u4")
    for first, last, first_lower in _NEWER_CASE_MAPPINGS:
        table[first : last + 1] = first_lower + np.arange(last - first + 1)
    return table


def _encode_words(codes: np.ndarray, is_word_start: np.ndarray) -> pa.LargeBinaryArray:
    data = codes.tobytes().decode("utf-32-le").encode()
    char_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
    offsets = np.append(char_offsets[np.flatnonzero(is_word_start)], len(data))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def verbatim_words(texts: Sequence[str]) -> PreTokens:
    """Split texts into words without normalization, keeping each word's leading space."""
    codes = code_points("".join(texts))
    text_starts = lengths_to_offsets(list(map(len, texts)))
    is_word_start = word_starts(codes, text_starts)
    offsets = np.flatnonzero(is_word_start).searchsorted(text_starts)
    return PreTokens(_encode_words(codes, is_word_start), offsets)


def lowered_words(texts: Sequence[str]) -> PreTokens:
    """Split texts into NFC-normalized words, lowercasing per character and dropping whitespace."""
    # U+0130 is the only uppercase letter whose lowercase form has two code points.
    texts = [_normalize_nfc(text).replace("İ", "İ".lower()) for text in texts]
    codes = _lowercase_table().take(code_points("".join(texts)))
    text_starts = lengths_to_offsets(list(map(len, texts)))
    is_word_start, in_word = bare_word_starts(codes, text_starts)
    offsets = np.flatnonzero(is_word_start).searchsorted(text_starts)
    char_indices = np.flatnonzero(in_word)
    return PreTokens(
        _encode_words(codes.take(char_indices), is_word_start.take(char_indices)),
        offsets,
    )


def marked_words(texts: Sequence[str], leading_space: bool) -> PreTokens:
    """Split texts on spaces, prefixing each word with one ``SPACE_MARK`` per preceding space."""
    texts = [
        text and (" " * leading_space + text).replace(" ", SPACE_MARK) for text in texts
    ]
    codes = code_points("".join(texts))
    text_starts = lengths_to_offsets(list(map(len, texts)))
    is_word_start = np.diff(np.int8(codes == ord(SPACE_MARK)), prepend=0) > 0
    is_word_start[text_starts[text_starts < len(codes)]] = True
    offsets = np.flatnonzero(is_word_start).searchsorted(text_starts)
    return PreTokens(_encode_words(codes, is_word_start), offsets)


def get_pre_tokenizer(config: dict) -> Callable[[Sequence[str]], PreTokens]:
    """Return the function that implements a tokenizer config's normalizer and pre-tokenizer."""
    steps = []
    for section, sequence_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        if step := config.get(section):
            steps += step.get(sequence_key, [step])
    for expected, pre_tokenizer in (
        (_LOWERCASE_STEPS, lowered_words),
        (_BYTE_LEVEL_STEPS, verbatim_words),
    ):
        if len(steps) == len(expected) and all(
            a.items() >= b.items() for a, b in zip(steps, expected)
        ):
            return pre_tokenizer
    raise ValueError(
        "the tokenizer normalises or cuts text in a way that is not supported"
    )
