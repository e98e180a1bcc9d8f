"""Components of fitted models: feature transformation steps followed by a predictor.

Components are plain records of numbers and arrays, so a saved model contains no executable code.
"""

from __future__ import annotations

import io
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields, replace
from importlib import import_module
from typing import Any

import numpy as np

from hamsift.functions.vectors import normalize_rows
from hamsift.models.sparse import Inputs, SparseRows

Step = Callable[[Inputs], Inputs]

# A model predicts spam if its score exceeds the threshold for that score type.
THRESHOLDS = {"probability": 0.5, "margin": 0.0, "log_odds": 0.0, "spam_votes": 1.5}
# Added to both p and 1 - p to keep the log odds finite.
MIN_PROBABILITY = 1e-15


def logistic(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(margins, -700)))


class Serializable:
    """Base class for dataclasses that serialize to JSON and arrays in a single ``.npz`` file."""

    def to_bytes(self) -> bytes:
        arrays: list[np.ndarray] = []

        def encode(value: Any) -> Any:
            if isinstance(value, Serializable):
                names = (field.name for field in fields(value))
                members = {name: encode(getattr(value, name)) for name in names}
                module = type(value).__module__.rpartition(".")[2]
                return {
                    "module": module,
                    "part": type(value).__name__,
                    "fields": members,
                }
            if isinstance(value, np.ndarray):
                arrays.append(value)
                return {"array": f"arr_{len(arrays) - 1}"}
            return (
                [encode(item) for item in value] if isinstance(value, tuple) else value
            )

        buffer = io.BytesIO()
        metadata_json = json.dumps(encode(self))
        np.savez(buffer, *arrays, outline=metadata_json)
        return buffer.getvalue()

    @staticmethod
    def from_bytes(content: bytes) -> Any:
        arrays = np.load(io.BytesIO(content), allow_pickle=False)

        def decode(value: Any) -> Any:
            if not isinstance(value, dict):
                return tuple(map(decode, value)) if isinstance(value, list) else value
            if "array" in value:
                return arrays[value["array"]]
            cls = getattr(
                import_module(f"hamsift.models.{value['module']}"), value["part"]
            )
            if not issubclass(cls, Serializable):
                raise ValueError(f"{value['part']} is not a part of a model")
            return cls(
                **{name: decode(member) for name, member in value["fields"].items()}
            )

        return decode(json.loads(arrays["outline"].item()))


@dataclass(frozen=True, eq=False)
class Selection(Serializable):
    """Selects a subset of feature columns."""

    columns: np.ndarray

    def __call__(self, inputs: SparseRows) -> SparseRows:
        return inputs.only_columns(self.columns)


@dataclass(frozen=True, eq=False)
class UnitTfIdf(Serializable):
    """Multiplies counts by their IDF and L2-normalizes each row."""

    idf: np.ndarray

    def __call__(self, counts: SparseRows) -> SparseRows:
        tfidf = counts.values * self.idf[counts.columns]
        norms = np.sqrt(counts.row_sums(tfidf * tfidf))
        return counts.with_values(tfidf / np.where(norms > 0, norms, 1)[counts.rows])


@dataclass(frozen=True, eq=False)
class Projection(Serializable):
    """Computes each row's dot products with the columns of ``directions``."""

    directions: np.ndarray

    def __call__(self, inputs: Inputs) -> np.ndarray:
        return inputs @ self.directions


@dataclass(frozen=True, eq=False)
class LeadingComponents(Serializable):
    """Keeps the first ``size`` components of a projection and L2-normalizes each row."""

    size: int

    def __call__(self, projected: np.ndarray) -> np.ndarray:
        return normalize_rows(projected[:, : self.size])


class Kernel(Serializable):
    """Converts pairwise comparisons between rows and landmarks into kernel values."""

    is_square = False

    @staticmethod
    def as_powers(kernels: Sequence[Kernel]) -> tuple[Step, list[int]] | None:
        """Return a step and the integer powers of its output that yield these kernels, or None."""
        return None


@dataclass(frozen=True, eq=False)
class Steps:
    """Applies a sequence of transformation steps in order."""

    steps: tuple[Step, ...]

    def __call__(self, inputs: Inputs) -> Inputs:
        for step in self.steps:
            inputs = step(inputs)
        return inputs


class Predictor(Serializable):
    """Scores rows for several hyperparameter settings at once, so trials share computation."""

    score_name: str

    def scores(self, inputs: Inputs) -> np.ndarray:
        """Return scores with one row per input row and one column per setting."""
        raise NotImplementedError

    def decisions(self, inputs: Inputs) -> np.ndarray:
        """Return decision values, positive for spam; probabilities are converted to log odds."""
        scores = self.scores(inputs)
        if self.score_name == "probability":
            return np.log(
                (scores + MIN_PROBABILITY) / ((1 - scores).clip(0) + MIN_PROBABILITY)
            )
        return scores - THRESHOLDS[self.score_name]

    def pick(self, setting: int) -> Predictor:
        """Return the predictor for a single hyperparameter setting."""
        raise NotImplementedError


@dataclass(frozen=True, eq=False)
class Model(Serializable):
    """Fitted pipeline that maps a message's feature counts to its score."""

    steps: tuple[Step, ...]
    predictor: Predictor

    @property
    def threshold(self) -> float:
        return THRESHOLDS[self.predictor.score_name]

    def score(self, counts: Inputs) -> np.ndarray:
        return self.predictor.scores(Steps(self.steps)(counts))[:, 0]

    def pick(self, setting: int) -> Model:
        return replace(self, predictor=self.predictor.pick(setting))
