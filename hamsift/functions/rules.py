"""Registry of user-defined tokenizers and token predicates, keyed by name.

Saved models store rule names rather than code, so loading a model never executes untrusted code.
Register the same rules before loading, and use a new name when a rule's implementation changes.
A rule's module must be importable on the executors, unless it is the main script.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial
from typing import NamedTuple, TypeVar

import pyarrow as pa

Code = TypeVar("Code", bound=Callable)

TOKENIZER = "tokenizer"
PYTHON_TEST = "test in Python"
SQL_TEST = "test in SQL"


class MissingRuleError(LookupError):
    """Raised when a tokenizer or detector references an unregistered rule."""


class Rule(NamedTuple):
    kind: str
    code: Callable
    origin: tuple[str, str]


_registered: dict[str, Rule] = {}


def _make_rule_decorator(
    name: str, kind: str, adapter: Callable | None = None
) -> Callable[[Code], Code]:
    if not name:
        raise ValueError("a rule needs a name")

    def register(func: Code) -> Code:
        origin = getattr(func, "__module__", ""), getattr(
            func, "__qualname__", type(func).__name__
        )
        if name in _registered and _registered[name].origin != origin:
            raise ValueError(f"the rule {name!r} is already registered with other code")
        _registered[name] = Rule(
            kind, partial(adapter, func) if adapter else func, origin
        )
        return func

    return register


def _apply_elementwise(test: Callable[[str], object], pieces: pa.Array) -> pa.Array:
    return pa.array([bool(test(token)) for token in pieces.to_pylist()], pa.bool_())


def tokenizer_rule(name: str) -> Callable[[Code], Code]:
    """Register the decorated function as a tokenizer that maps a text to its tokens."""
    return _make_rule_decorator(name, TOKENIZER)


def piece_rule(name: str) -> Callable[[Code], Code]:
    """Register the decorated scalar predicate, which is called once per distinct token per batch."""
    return _make_rule_decorator(name, PYTHON_TEST, _apply_elementwise)


def arrow_rule(name: str) -> Callable[[Code], Code]:
    """Register the decorated predicate, which maps an Arrow array of distinct tokens to booleans."""
    return _make_rule_decorator(name, PYTHON_TEST)


def column_rule(name: str) -> Callable[[Code], Code]:
    """Register the decorated predicate, which maps a token Column to a JVM-evaluated condition."""
    return _make_rule_decorator(name, SQL_TEST)


def find_rule(name: str, *kinds: str) -> Rule:
    if name not in _registered or _registered[name].kind not in kinds:
        raise MissingRuleError(f"no {' or '.join(kinds)} is registered as {name!r}")
    return _registered[name]


def get_predicates_by_kind(names: Iterable[str], kind: str) -> dict[str, Callable]:
    """Return the named predicates of one kind, raising if a name is not a registered predicate."""
    rules = {name: find_rule(name, PYTHON_TEST, SQL_TEST) for name in names}
    return {name: rule.code for name, rule in rules.items() if rule.kind == kind}


def evaluate_predicates(
    predicates: dict[str, Callable], pieces: Sequence[str]
) -> list[list[str]]:
    """Return the names of the Python predicates that each token satisfies."""
    matched_rules: list[list[str]] = [[] for _ in pieces]
    for name, predicate in predicates.items():
        results = pa.array(
            predicate(pa.array(pieces, pa.string())), pa.bool_()
        ).to_pylist()
        for token_rules, is_match in zip(matched_rules, results, strict=True):
            if is_match:
                token_rules.append(name)
    return matched_rules
