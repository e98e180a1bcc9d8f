"""Detectors that count raw tokens dropped by word tokenization, e.g. amounts and long numbers."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from hamsift.functions.rules import (
    PYTHON_TEST,
    SQL_TEST,
    evaluate_predicates,
    get_predicates_by_kind,
)
from hamsift.functions.text import Splitter, escape_char_class
from hamsift.functions.token_batch import TokenBatch
from hamsift.session import ship_package
from hamsift.settings import DEFAULTS


def _join_patterns(patterns: Iterable[str]) -> str:
    return "|".join(f"(?:{pattern})" for pattern in patterns) or "(?!)"


@dataclass(frozen=True)
class Detector:
    """Matches raw tokens that satisfy any of its ``patterns`` or ``rules``.

    Patterns are Java regular expressions, written without anchors, that must match the whole token.
    Rules are the names of user-defined predicates; see ``hamsift.functions.rules``.
    """

    name: str
    patterns: Sequence[str] = ()
    rules: Sequence[str] = ()

    def __post_init__(self) -> None:
        if not self.name:
            raise ValueError("a detector needs a name")
        if str in (type(self.patterns), type(self.rules)) or not (
            self.patterns or self.rules
        ):
            raise ValueError(
                "a detector needs a list of at least one pattern, rule or component"
            )
        for field in ("patterns", "rules"):
            object.__setattr__(self, field, tuple(getattr(self, field)))

    def matches(self, token: Column, matched_rules: Column | None = None) -> Column:
        """Return whether a token matches. Python predicates match if named in ``matched_rules``."""
        conditions = (
            [token.rlike(rf"\A(?:{_join_patterns(self.patterns)})\z")]
            if self.patterns
            else []
        )
        conditions += [
            predicate(token)
            for predicate in get_predicates_by_kind(self.rules, SQL_TEST).values()
        ]
        if matched_rules is not None:
            conditions += [
                F.array_contains(matched_rules, name)
                for name in get_predicates_by_kind(self.rules, PYTHON_TEST)
            ]
        return reduce(or_, conditions, F.lit(False)).eqNullSafe(True)


def python_tests(detectors: Iterable[Detector]) -> dict[str, Callable]:
    """Return the detectors' Python predicates by name, raising if a rule is not registered."""
    return get_predicates_by_kind(
        (rule for detector in detectors for rule in detector.rules), PYTHON_TEST
    )


@cache
def numeral_letters() -> str:
    """Return all Unicode letters that have a numeric value, such as 三."""
    numeric_chars = filter(str.isnumeric, map(chr, range(sys.maxunicode + 1)))
    return "".join(filter(str.isalpha, numeric_chars))


def _numeric_char_pattern() -> str:
    # Check the Unicode category first to avoid scanning the numeral list for ordinary letters.
    return rf"[\p{{N}}[\p{{Lo}}&&[{escape_char_class(numeral_letters())}]]]"


def currency_detector(name: str, symbols: str = DEFAULTS.currencies) -> Detector:
    """Build a detector for a single currency symbol, alone or before or after a number."""
    if not symbols:
        raise ValueError("a currency detector needs at least one sign")
    symbol = f"[{escape_char_class(symbols)}]"
    numeric = _numeric_char_pattern()
    return Detector(name, [f"{symbol}{numeric}*+", f"{numeric}++{symbol}"])


def number_detector(name: str, min_length: int = 3) -> Detector:
    """Build a detector for tokens made of at least ``min_length`` numeric characters."""
    if min_length < 1:
        raise ValueError("a number detector needs a least length of 1 or more")
    return Detector(name, [f"{_numeric_char_pattern()}{{{min_length},}}+"])


def any_of(name: str, *components: Detector) -> Detector:
    """Build a detector that matches when any of its components matches."""
    patterns = [pattern for component in components for pattern in component.patterns]
    return Detector(
        name, patterns, [rule for component in components for rule in component.rules]
    )


def standard_detectors(currencies: str = DEFAULTS.currencies) -> tuple[Detector, ...]:
    currency = currency_detector("[CURRENCY]", currencies)
    number = number_detector("[NUMBER]")
    return currency, number, any_of("[CURRENCY_OR_NUMBER]", currency, number)


def _apply_python_rules(
    text: Column, predicates: dict[str, Callable], splitter: Splitter
) -> Column:
    """Return tokens (``piece``) that match a Python predicate, with the rule names (``passed``)."""
    ship_package(SparkSession.active())
    split_fn = splitter.in_python()

    @F.arrow_udf("array<struct<piece: string, passed: array<string>>>")
    def find_matching_tokens(texts: pa.Array) -> pa.Array:
        tokens = TokenBatch.of(texts, split_fn, str)
        matched_rules = evaluate_predicates(predicates, tokens.names)
        arrays = pa.array(tokens.names, pa.string()), pa.array(
            matched_rules, pa.list_(pa.string())
        )
        matched_tokens = tokens.only(np.array(list(map(bool, matched_rules)), bool))
        return matched_tokens.lists(
            pa.StructArray.from_arrays(arrays, ["piece", "passed"])
        )

    return find_matching_tokens(text)


def count_matches(
    text: Column, detectors: Sequence[Detector], splitter: Splitter
) -> Column:
    """Return an array with the number of matching raw tokens for each detector.

    A single scan prefilters tokens by prefix, so the full patterns only run on a few candidates.
    Python predicates are evaluated once per distinct token in a batch. Each occurrence counts once
    per detector, even if it matches several patterns or rules.
    """
    patterns = dict.fromkeys(
        pattern for detector in detectors for pattern in detector.patterns
    )
    has_sql_predicates = any(
        get_predicates_by_kind(detector.rules, SQL_TEST) for detector in detectors
    )
    scans = [
        splitter.pieces(
            text, "" if has_sql_predicates else _join_patterns(patterns)
        ).alias("likely")
    ]
    if python_predicates := python_tests(detectors):
        scans.append(
            _apply_python_rules(text, python_predicates, splitter).alias("passing")
        )

    def count_for_detector(candidates: Column, detector: Detector) -> Column:
        def is_python_only_match(candidate: Column) -> Column:
            return detector.matches(
                candidate["piece"], candidate["passed"]
            ) & ~detector.matches(candidate["piece"])

        sql_count = F.size(
            F.filter(candidates["likely"], lambda token: detector.matches(token))
        )
        return (
            sql_count + F.size(F.filter(candidates["passing"], is_python_only_match))
            if python_predicates
            else sql_count
        )

    # Wrap the scans in a single-element array so they are evaluated once for all detectors.
    return F.transform(
        F.array(F.struct(*scans)),
        lambda candidates: F.array(
            *(count_for_detector(candidates, detector) for detector in detectors)
        ),
    )[0]
