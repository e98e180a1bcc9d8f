"""Run configuration, built from keyword arguments or a TOML file."""

from __future__ import annotations

import re
import tomllib
from dataclasses import dataclass, fields
from pathlib import Path

_CHOICES = {"feature_selector": ("model", "svd"), "linear_solver": ("lbfgs", "sgd")}
_MIN_VALUES = {
    "seed": 0,
    "trials": 1,
    "folds": 2,
    "max_epochs": 1,
    "landmarks": 2,
    "max_tree_rows": 2,
    "max_tokens": 3,
}


@dataclass(frozen=True)
class Settings:
    """Settings for corpus construction, data splits and hyperparameter tuning."""

    seed: int = 42
    use_mail: bool = False
    use_sms: bool = True
    keep_repeats: bool = False
    test_share: float = 0.2
    validation_share: float = 0.1
    currencies: str = "$£€"
    separators: str = ""
    feature_selector: str = "model"
    trials: int = 30
    folds: int = 3
    measure: str = "f05"
    linear_solver: str = "lbfgs"
    max_epochs: int = 50
    bins: int = 32
    landmarks: int = 512
    max_tree_rows: int = 250_000
    max_tokens: int = 128

    def __post_init__(self) -> None:
        if not (self.use_mail or self.use_sms):
            raise ValueError("switch on at least one source: use_mail or use_sms")
        for name, choices in _CHOICES.items():
            if getattr(self, name) not in choices:
                raise ValueError(
                    f"{name} must be one of {choices}, not {getattr(self, name)!r}"
                )
        for name in ("test_share", "validation_share"):
            if not 0 < getattr(self, name) < 1:
                raise ValueError(f"{name} must lie between 0 and 1")
        if not 2 <= self.bins <= 256:
            raise ValueError("bins must be from 2 to 256")
        for name, min_value in _MIN_VALUES.items():
            if getattr(self, name) < min_value:
                raise ValueError(f"{name} must be at least {min_value}")
        if not self.currencies:
            raise ValueError("currencies must hold at least one sign")
        if re.compile(self.separators).groups:
            raise ValueError("separators must not have capturing groups")

    @classmethod
    def from_file(cls, path: str | Path) -> Settings:
        """Load settings from a flat TOML file, using defaults for any missing keys."""
        values = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        unknown_keys = sorted(set(values) - {field.name for field in fields(cls)})
        if unknown_keys:
            raise ValueError(f"unknown settings in {path}: {', '.join(unknown_keys)}")
        return cls(**values)


DEFAULTS = Settings()
