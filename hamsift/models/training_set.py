"""Training data and the preprocessing artifacts computed before fitting a classifier."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import cached_property
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsift.models.linear import LOG, Linear, LinearProblem, fit_linear
from hamsift.models.parts import Selection, UnitTfIdf
from hamsift.models.passes import FitSpec, TrainingMatrix, repartition_for_training
from hamsift.operators.condensed import (
    preaggregate_features,
    with_count_vectors,
    with_features,
)
from hamsift.operators.corpus import is_usable, require_message_columns
from hamsift.operators.features import (
    NO_FOLD,
    ROWS_PER_RAREST_TERM,
    MatchTotals,
    best_detector,
    fit_features,
    match_totals,
)
from hamsift.operators.ordering import KeyRange
from hamsift.operators.splits import (
    VALIDATION,
    Ranges,
    random_draw,
    stratified_fold,
    stratified_subset,
)
from hamsift.operators.tokens import Tokenizer
from hamsift.session import run_concurrently
from hamsift.settings import DEFAULTS, Settings
from hamsift.sizing import collect_arrow_bounded, small_table
from hamsift.storage import Output, cached, stage

SELECTION_ALPHA = 1e-4
_SELECTION_TOLERANCE = 5e-4


def strong_columns(selector: Linear) -> np.ndarray:
    """Return the indices of features whose coefficient magnitude is at least the mean magnitude."""
    magnitudes = np.abs(selector.coefficients[:, 0])
    return np.flatnonzero(magnitudes >= min(magnitudes.mean(), magnitudes.max()))


class _ClassStats(NamedTuple):
    """Per-class counts and ranges of ids and random draws, plus detector match totals."""

    ids: Ranges
    draws: Ranges
    matches: MatchTotals


class TrainingSet:
    """Usable labelled rows with unique ids. Derived data is computed lazily and cached.

    With ``cross_validated``, features are also fitted with each fold held out, so that no fold is
    evaluated by a model trained on it. With a ``store``, tokens, features and feature selections
    are persisted and reused by later training sets built from the same rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        tokenizer: Tokenizer,
        settings: Settings = DEFAULTS,
        cross_validated: bool = False,
        store: Output | None = None,
    ) -> None:
        require_message_columns(rows, "training rows")
        self.rows = rows
        self.tokenizer = tokenizer
        self.settings = settings
        self.folds = settings.folds if cross_validated else 0
        tokenizer_config = repr(
            (tokenizer.splitter, tokenizer.detectors, tokenizer.rule)
        ).encode()
        self._store = (
            store and store / hashlib.sha256(tokenizer_config).hexdigest()[:12]
        )

    def _recalled(self, name: str) -> Any:
        """Load a model-sized JSON value from the store, or return None if it is missing."""
        is_stored = self._store and (self._store / name).finished
        return (self._store / name).read_json() if is_stored else None

    def _remember(self, name: str, value: Any) -> Any:
        if self._store:
            (self._store / name).write_json(value)
        return value

    @cached_property
    def _tokenized(self) -> DataFrame:
        flagged = self.rows.select(
            "message_id", "is_spam", "message", is_usable().alias("usable")
        )
        if self._store:
            return (self._store / "lines").read_or_write(
                lambda: self.tokenizer.condense(flagged)
            )
        return stage(self.tokenizer.condense(flagged))

    @cached_property
    def _census(self) -> _ClassStats:
        """Per-class statistics needed before fitting features, computed in a single scan."""
        keys = F.col("message_id"), random_draw(self.settings.seed)
        range_aggs = (F.struct(F.count("*"), F.min(key), F.max(key)) for key in keys)
        by_class = self._tokenized.groupBy(F.when(F.col("usable"), F.col("is_spam")))
        stats_df = by_class.agg(*range_aggs, match_totals(self.tokenizer.detectors))
        stats = _ClassStats({}, {}, {})
        for label, ids, draws, matches in stats_df.collect():
            if label is None:
                raise ValueError(
                    f"{ids[0]} training rows lack a message or a label of 0 or 1"
                )
            stats.ids[label], stats.draws[label] = KeyRange(*ids), KeyRange(*draws)
            stats.matches[label] = matches
        return stats

    @property
    def class_rows(self) -> tuple[int, int]:
        """Ham and spam row counts. Raises ValueError if a row lacks text or a valid label."""
        ids = self._census.ids
        ham, spam = (ids[label].rows if label in ids else 0 for label in (0, 1))
        return ham, spam

    def require_both_classes(self) -> None:
        ham, spam = self.class_rows
        if not (ham and spam):
            raise ValueError(
                f"training needs both classes, got {ham} ham and {spam} spam"
            )

    @cached_property
    def analyzed(self) -> DataFrame:
        """All rows with ``message_id``, ``is_spam``, ``fold``, ``matches`` and ``features``."""
        return with_features(self._in_folds, self.tokenizer)

    @cached_property
    def _in_folds(self) -> DataFrame:
        df = self._tokenized.drop("usable")
        fold = (
            stratified_fold(df, self.folds, self._census.ids)
            if self.folds
            else F.lit(0)
        )
        return df.withColumn("fold", fold)

    @property
    def rows_without(self) -> dict[int, int]:
        """Training row counts by held-out fold, starting with ``NO_FOLD``."""
        total, counts = sum(self.class_rows), {}
        for fold in range(self.folds):
            counts[fold] = total - sum(
                len(range(fold, n, self.folds)) for n in self.class_rows
            )
        return {NO_FOLD: total, **counts}

    def _fitted_features(self) -> list[tuple]:
        detector = best_detector(self._census.matches, self.tokenizer.detectors)
        min_doc_freq = min(self.rows_without.values()) // ROWS_PER_RAREST_TERM
        partial_counts = preaggregate_features(
            self._in_folds, self.tokenizer, min_doc_freq
        )
        features = fit_features(
            partial_counts, self.rows_without, detector, pooled=True
        )
        return sorted(
            zip(*collect_arrow_bounded(features, "features").to_pydict().values())
        )

    @cached_property
    def _feature_rows(self) -> list[tuple]:
        name = f"features_for_{self.folds}_folds"
        rows = self._recalled(name) or self._remember(name, self._fitted_features())
        return list(map(tuple, rows))

    @cached_property
    def features(self) -> DataFrame:
        """Features by held-out fold. The detector is selected once, using all rows."""
        schema = "left_out int, feature_name string, doc_freq bigint, idf double"
        return small_table(self.rows.sparkSession, self._feature_rows, schema)

    @cached_property
    def _idf(self) -> dict[int, dict[str, float]]:
        idf_by_fold: dict[int, dict[str, float]] = {}
        for held_out_fold, name, _, idf in self._feature_rows:
            idf_by_fold.setdefault(held_out_fold, {})[name] = idf
        return idf_by_fold

    @cached_property
    def feature_names(self) -> list[str]:
        """Column names of ``matrix``: all features used by any fit, sorted by code point."""
        return sorted(set().union(*self._idf.values()))

    def _is_validation(self, rows: DataFrame) -> Column:
        fractions = {VALIDATION: self.settings.validation_share}
        subset = stratified_subset(
            rows, fractions, self.settings.seed, ranges=self._census.draws
        )
        return subset == VALIDATION

    @cached_property
    def matrix(self) -> TrainingMatrix:
        return self.matrix_of()

    def matrix_of(self, vocabulary: Sequence[str] = ()) -> TrainingMatrix:
        """Build a count matrix over the given or fitted vocabulary, flagging validation rows."""
        tokenized = self._tokenized
        num_rows = sum(self.class_rows)
        feature_names, is_validation = run_concurrently(
            self.rows.sparkSession,
            lambda: vocabulary or self.feature_names,
            lambda: self._is_validation(tokenized),
        )
        id_hash = F.xxhash64("message_id", F.lit(self.settings.seed))
        df = self._in_folds.withColumns({"validation": is_validation, "draw": id_hash})
        partitioned = repartition_for_training(
            with_count_vectors(df, self.tokenizer, feature_names), num_rows
        )
        return TrainingMatrix(*partitioned, len(feature_names), self.class_rows)

    @cached_property
    def fits(self) -> list[FitSpec]:
        """Fit specs with L2-normalized TF-IDF inputs: all rows first, then each held-out fold."""
        feature_index = {name: i for i, name in enumerate(self.feature_names)}
        fits = []
        for held_out_fold, idf in self._idf.items():
            selection = Selection(np.array([feature_index[name] for name in idf]))
            steps = selection, UnitTfIdf(np.array([*idf.values()]))
            fits.append(
                FitSpec(
                    held_out_fold, self.rows_without[held_out_fold], len(idf), steps
                )
            )
        return fits

    def selectors(self, alpha: float = SELECTION_ALPHA) -> list[Linear]:
        """Return the unweighted logistic regression used for feature selection in each fit."""

        def get_cache_key(fit: FitSpec) -> str:
            suffix = (
                "all"
                if fit.left_out == NO_FOLD
                else f"without_{fit.left_out}_of_{self.folds}"
            )
            return f"selector_{alpha}_{suffix}"

        weights = {fit: self._recalled(get_cache_key(fit)) for fit in self.fits}
        if problems := [
            LinearProblem(fit, [alpha]) for fit in self.fits if not weights[fit]
        ]:
            with cached(self.matrix.batches):
                fitted = fit_linear(
                    self.matrix, problems, LOG, _SELECTION_TOLERANCE, balanced=False
                )
            for problem, (model, _) in zip(problems, fitted):
                params = np.append(
                    model.predictor.coefficients, model.predictor.intercepts
                )
                weights[problem.fit] = self._remember(
                    get_cache_key(problem.fit), params.tolist()
                )
        arrays = map(np.array, weights.values())
        return [
            Linear(params[:-1, None], params[-1:], "probability") for params in arrays
        ]

    def selections(self, alpha: float = SELECTION_ALPHA) -> list[np.ndarray]:
        """Return the selected column indices for each fit."""
        return list(map(strong_columns, self.selectors(alpha)))
