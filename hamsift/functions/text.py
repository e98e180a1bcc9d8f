"""Unicode-aware text splitting."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from hamsift.settings import DEFAULTS, Settings

# Character class body for Unicode whitespace and the separators U+001C to U+001F.
# Java checks individual characters with one table lookup, but needs a separate call for each range.
WHITE_SPACE = r"\x09\x0A\x0B\x0C\x0D\x1C\x1D\x1E\x1F\x85\p{Z}"
# Java lookbehind only operates on full code points if the pattern contains a non-BMP character.
_NON_BMP_LETTER = "\N{LINEAR B SYLLABLE B008 A}"


def escape_char_class(characters: str) -> str:
    """Escape characters so they match literally inside a Java regex character class."""
    return "".join(rf"\x{{{ord(character):X}}}" for character in characters)


@dataclass(frozen=True)
class Splitter:
    """Splits text into raw tokens: maximal runs of letters, numbers, underscores and currency symbols.

    If ``separators`` is set, the text is split on that regular expression instead. It must have no
    capturing groups and behave the same in Python and Java.
    """

    currencies: str = DEFAULTS.currencies
    separators: str = DEFAULTS.separators

    @classmethod
    def of(cls, settings: Settings) -> Splitter:
        return cls(settings.currencies, settings.separators)

    @property
    def ends_at_spaces(self) -> bool:
        """Whether a space is guaranteed to be a token boundary, regardless of context."""
        return not self.separators and " " not in self.currencies

    def pieces(self, text: Column, prefix_pattern: str = "") -> Column:
        """Split a column into raw tokens; any not starting with ``prefix_pattern`` may be omitted."""
        if self.separators:
            return F.array_remove(F.split(text, f"(?U){self.separators}"), "")
        char_class = (
            rf"[\p{{L}}\p{{N}}_{escape_char_class(self.currencies)}{_NON_BMP_LETTER}]"
        )
        return F.regexp_extract_all(
            text, F.lit(f"(?<!{char_class})(?={prefix_pattern}){char_class}++"), 0
        )

    def in_python(self) -> Callable[[str], list[str]]:
        """Return the Python equivalent of ``pieces`` for splitting single strings within a task."""
        if self.separators:
            split = re.compile(self.separators).split
            return lambda text: list(filter(None, split(text)))
        return re.compile(rf"[\w{re.escape(self.currencies)}]+").findall


def split_on_whitespace(text: Column) -> Column:
    """Split text into whitespace-delimited tokens."""
    return F.regexp_extract_all(text, F.lit(f"[^{WHITE_SPACE}]+"), 0)


def word_count(text: Column) -> Column:
    """Count the whitespace-delimited tokens in a text."""
    return F.array_size(split_on_whitespace(text))
