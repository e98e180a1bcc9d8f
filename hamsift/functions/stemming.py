"""Porter stemmer ("An algorithm for suffix stripping", 1980) with common extensions.

Rules use a word's consonant-vowel pattern, which encodes each character as ``v`` (vowel) or ``c``
(consonant). Digits and non-ASCII letters are treated as consonants.
"""

from __future__ import annotations

from functools import lru_cache

# Overrides for words that the rules would stem incorrectly.
_IRREGULAR_STEMS = {
    "canning": "canning",
    "cannings": "canning",
    "dying": "die",
    "exceed": "exceed",
    "howe": "howe",
    "inning": "inning",
    "innings": "inning",
    "lying": "lie",
    "news": "news",
    "outing": "outing",
    "outings": "outing",
    "proceed": "proceed",
    "skies": "sky",
    "sky": "sky",
    "succeed": "succeed",
    "tying": "tie",
}

# Suffix replacements for steps 2 to 4 of the paper.
_DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "bli": "ble",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
    "fulli": "ful",
}
_DERIVED_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
_LAST_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ou ism ate iti ous ive ize".split(),
    "",
)


def _consonant_vowel_pattern(word: str) -> str:
    pattern, char_type = [], "v"
    for character in word:
        char_type = (
            "v"
            if character in "aeiou" or (character == "y" and char_type == "c")
            else "c"
        )
        pattern.append(char_type)
    return "".join(pattern)


def _measure(word: str) -> int:
    return _consonant_vowel_pattern(word).count("vc")


def _ends_with_short_syllable(word: str) -> bool:
    pattern = _consonant_vowel_pattern(word)
    return pattern == "vc" or (pattern.endswith("cvc") and word[-1] not in "wxy")


def _replace_suffix(word: str, replacements: dict[str, str], min_measure: int) -> str:
    """Replace the longest matching suffix if the stem's measure is at least ``min_measure``."""
    if not word.endswith(tuple(replacements)):
        return word
    suffix = max(filter(word.endswith, replacements), key=len)
    base = word.removesuffix(suffix)
    return base + replacements[suffix] if _measure(base) >= min_measure else word


def _strip_plural_suffix(word: str) -> str:
    if word.endswith("sses") or (word.endswith("ies") and len(word) != 4):
        return word[:-2]
    return word if word.endswith("ss") else word.removesuffix("s")


def _strip_tense_suffix(word: str) -> str:
    if word.endswith("ied"):
        return word[:-1] if len(word) == 4 else word[:-2]
    if word.endswith("eed"):
        return _replace_suffix(word, {"eed": "ee"}, 1)
    base = word[:-2] if word.endswith("ed") else word.removesuffix("ing")
    if base == word or "v" not in (pattern := _consonant_vowel_pattern(base)):
        return word
    if base.endswith(("at", "bl", "iz")):
        return base + "e"
    if pattern.endswith("c") and base.endswith(base[-1] * 2):
        return base if base[-1] in "lsz" else base[:-1]
    return (
        base + "e" if _measure(base) == 1 and _ends_with_short_syllable(base) else base
    )


def _reduce_double_suffix(word: str) -> str:
    if word.endswith("logi"):
        return _replace_suffix(word, {"ogi": "og"}, 1)
    if word.endswith("alli"):
        word = _replace_suffix(word, _DOUBLE_SUFFIXES, 1)
    return _replace_suffix(word, _DOUBLE_SUFFIXES, 1)


def _normalize_ending(word: str) -> str:
    if word.endswith("e"):
        word = _replace_suffix(
            word, {"e": ""}, 2 if _ends_with_short_syllable(word[:-1]) else 1
        )
    return _replace_suffix(word, {"l": ""}, 2) if word.endswith("ll") else word


@lru_cache(maxsize=1 << 17)
def stem(word: str) -> str:
    """Return the stem of a lowercase word."""
    if len(word) <= 2 or word in _IRREGULAR_STEMS:
        return _IRREGULAR_STEMS.get(word, word)
    word = _strip_tense_suffix(_strip_plural_suffix(word))
    if (
        len(word) > 2
        and word.endswith("y")
        and _consonant_vowel_pattern(word)[-2] == "c"
    ):
        word = word[:-1] + "i"
    word = _replace_suffix(_reduce_double_suffix(word), _DERIVED_SUFFIXES, 1)
    last_suffixes = {"ion": ""} if word.endswith(("sion", "tion")) else _LAST_SUFFIXES
    return _normalize_ending(_replace_suffix(word, last_suffixes, 2))
