"""Train or load any of the twelve bag-of-words classifiers."""

from __future__ import annotations

import logging
import threading
from collections import ChainMap
from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from functools import cached_property, partial
from random import Random

import numpy as np

from hamsift.models import naive_bayes
from hamsift.models.classifier import Classifier, load_saved_params
from hamsift.models.criteria import Metric, resolve_metric
from hamsift.models.ensembles import MEMBERS, EnsembleMembers
from hamsift.models.learners import (
    DEFAULT_COMPONENTS,
    LEARNERS,
    MAX_COMPONENTS,
    Learner,
    get_learners,
)
from hamsift.models.parts import LeadingComponents, Model, Projection, Selection
from hamsift.models.passes import FitSpec, Hyperparams
from hamsift.models.svd import compute_truncated_svd
from hamsift.models.training_set import SELECTION_ALPHA, TrainingSet
from hamsift.models.tuning import HyperparamSearch, search, training_accuracy
from hamsift.operators.features import NO_FOLD
from hamsift.session import run_concurrently, map_concurrently
from hamsift.storage import Output, cached

log = logging.getLogger(__name__)

ENSEMBLES = ("voting", "stacking")
CLASSIFIERS = ("naive_bayes", *LEARNERS, *ENSEMBLES)

# This limit applies separately to the ensemble members and to the other classifiers.
_MAX_CONCURRENT_MODELS = 3


class Trainer:
    """Trains classifiers on one training set and saves each by name under ``models``.

    Tokens, features, feature selection and fitted ensemble members are shared across classifiers.
    If ``models`` already contains a logistic regression, its ``alpha`` is used to select features.

    Trials are scored by ``measure``, which defaults to the configured metric; voting and stacking
    members are always selected by spam F0.5. ``learners`` extends or overrides the default learners.
    """

    def __init__(
        self,
        data: TrainingSet,
        models: Output,
        measure: Metric | str | None = None,
        learners: Mapping[str, Learner] | None = None,
    ) -> None:
        self.data, self.models = data, models
        self.measure = resolve_metric(measure or data.settings.measure)
        self.learners = {**get_learners(data.settings), **(learners or {})}
        selector_params = load_saved_params(models / "logistic_regression")
        self.selection_alpha = (
            selector_params["alpha"] if selector_params else SELECTION_ALPHA
        )
        self._spark = data.rows.sparkSession
        self._seed = data.settings.seed
        self._searches: dict[str, HyperparamSearch] = {}
        self._fixed: dict[tuple, HyperparamSearch] = {}
        self._projections: dict[int, list[Projection]] = {}
        self._preparing = threading.Lock()

    def classifier(self, name: str, params: Hyperparams | None = None) -> Classifier:
        """Load the classifier if it has been fully saved; otherwise tune, train and save it.

        Passing ``params`` skips tuning; omitted hyperparameters use their defaults.
        """
        if name not in (*CLASSIFIERS, *self.learners):
            raise ValueError(
                f"unknown classifier {name!r}; choose from {', '.join(CLASSIFIERS)}"
            )
        output = self.models / name
        if output.finished:
            return Classifier.load(output)
        if params is not None:
            if name not in self.learners:
                raise ValueError(f"{name} takes no setting")
            self._searches[name] = self._at(name, params)
        if name == "naive_bayes":
            trained = naive_bayes.train(self.data, output)
        else:
            trained = self._tuned(name)
            trained.save(output)
        accuracy = trained.report["training_accuracy"]
        log.info("%s %s: training accuracy %.3f", name, dict(trained.setting), accuracy)
        return trained

    def saved(self, name: str) -> Output:
        """Return the classifier's output location, training it first if it is not saved yet."""
        if not (self.models / name).finished:
            self.classifier(name)
        return self.models / name

    def classifiers(self, names: Sequence[str] = CLASSIFIERS) -> list[Classifier]:
        """Load or train classifiers concurrently; ensembles wait only for their members."""
        unique_names = list(dict.fromkeys(names))
        ensemble_group = [
            name for name in unique_names if name in (*MEMBERS, *ENSEMBLES)
        ]

        def train_group(group: Sequence[str]) -> dict[str, Classifier]:
            return dict(
                zip(
                    group,
                    map_concurrently(
                        self._spark, load_or_train, group, _MAX_CONCURRENT_MODELS
                    ),
                )
            )

        def load_or_train(name: str) -> Classifier:
            with self._preparing if name == "naive_bayes" else nullcontext():
                return self.classifier(name)

        def train_members_then_ensembles() -> dict[str, Classifier]:
            members = train_group([name for name in ensemble_group if name in MEMBERS])
            return {
                name: members.get(name) or self.classifier(name)
                for name in ensemble_group
            }

        train_others = partial(
            train_group, [name for name in unique_names if name not in ensemble_group]
        )
        by_name = ChainMap(
            *run_concurrently(self._spark, train_members_then_ensembles, train_others)
        )
        return [by_name[name] for name in names]

    def untuned(
        self, names: Sequence[str], **required_params: float
    ) -> list[Classifier]:
        """Load saved classifiers and train the rest with default hyperparameters, without saving.

        A saved classifier is reused only if it matches ``required_params``. Naive Bayes has nothing
        to tune, so it is always saved.
        """

        def is_saved(name: str) -> bool:
            saved_params = load_saved_params(self.models / name)
            return (
                saved_params is not None
                and required_params.items() <= saved_params.items()
            )

        needs_members = any(name in ENSEMBLES and not is_saved(name) for name in names)
        members = self.committee(tune=False, needed=names) if needs_members else None

        def load_or_train(name: str) -> Classifier:
            if is_saved(name) or name == "naive_bayes":
                with self._preparing:
                    return self.classifier(name)
            if name in ENSEMBLES:
                return self._ensemble(name, members)
            result = self._at(name, required_params)
            return self._wrapped(name, result.models[NO_FOLD], result.setting, {})

        return map_concurrently(self._spark, load_or_train, names, len(names))

    def tune(self, name: str, defer_refit: bool = False) -> HyperparamSearch:
        """Run a seeded random hyperparameter search within the trial budget."""
        if name not in self._searches:
            if not self.data.folds:
                raise ValueError("tuning needs a cross-validated training set")
            rng = Random(self._seed)
            candidates = self.learners[name].drawn(rng, self.data.settings.trials)
            if self._reduces(name):
                with self._preparing:
                    max_components = min(MAX_COMPONENTS, self.data.fits[0].width)
                candidates = [
                    {**params, "components": rng.randint(1, max_components)}
                    for params in candidates
                ]
            self._searches[name] = self._search(name, candidates, defer_refit)
        return self._searches[name]

    def committee(
        self, tune: bool = True, needed: Sequence[str] = ()
    ) -> EnsembleMembers:
        """Fit ensemble members with saved hyperparameters, falling back to tuning or defaults.

        Refitting a member on all rows is deferred until it is selected, unless it is in ``needed``.
        """
        if not self.data.folds:
            raise ValueError("ensembles need a cross-validated training set")

        def fit_member(name: str) -> HyperparamSearch:
            saved_params = load_saved_params(self.models / name)
            if name in self._searches or (tune and not saved_params):
                return self.tune(name, defer_refit=name not in needed)
            return self._at(name, saved_params or {}, defer_refit=name not in needed)

        searches = map_concurrently(self._spark, fit_member, MEMBERS, len(MEMBERS))
        return EnsembleMembers(self.data.matrix, dict(zip(MEMBERS, searches)))

    def _at(
        self, name: str, params: Hyperparams, defer_refit: bool = False
    ) -> HyperparamSearch:
        """Fit and cache models for fixed hyperparameters; omitted ones use their defaults."""
        cache_key = name, *params.items()
        if cache_key not in self._fixed:
            merged_params = {**self.learners[name].default, **params}
            self._fixed[cache_key] = self._search(name, [merged_params], defer_refit)
        return self._fixed[cache_key]

    @cached_property
    def _tuned_committee(self) -> EnsembleMembers:
        return self.committee()

    def _reduces(self, name: str) -> bool:
        return (
            self.learners[name].selects_features
            and self.data.settings.feature_selector == "svd"
        )

    @cached_property
    def _selected_fits(self) -> list[FitSpec]:
        selections = self.data.selections(self.selection_alpha)
        return [
            fit.then(Selection(features), len(features))
            for fit, features in zip(self.data.fits, selections)
        ]

    def _reduced_fits(self, component_counts: Sequence[int]) -> list[list[FitSpec]]:
        """Return fit specs for each component count; each fit's SVD uses only its own rows."""
        max_components = max(component_counts)
        fits = self.data.fits

        def fit_projection(fit: FitSpec) -> Projection:
            _, loadings = compute_truncated_svd(
                self.data.matrix, fit, max_components, self._seed
            )
            return Projection(loadings if loadings.size else np.zeros((fit.width, 1)))

        def add_projection(fit: FitSpec, projection: Projection, k: int) -> FitSpec:
            width = min(k, projection.directions.shape[1])
            return fit.then(projection).then(LeadingComponents(width), width)

        if max_components not in self._projections:
            self._projections[max_components] = map_concurrently(
                self._spark, fit_projection, fits, 2
            )
        pairs = list(zip(fits, self._projections[max_components]))
        fits_by_k = {
            k: [add_projection(*pair, k) for pair in pairs]
            for k in set(component_counts)
        }
        return [fits_by_k[k] for k in component_counts]

    def _search(
        self, name: str, candidates: Sequence[Hyperparams], defer_refit: bool
    ) -> HyperparamSearch:
        learner = self.learners[name]
        options = self.data.settings
        with self._preparing:
            self.data.require_both_classes()
            matrix = self.data.matrix
            if self._reduces(name):
                component_counts = [
                    params.get("components", DEFAULT_COMPONENTS)
                    for params in candidates
                ]
                fits = self._reduced_fits(component_counts)
                candidates = [
                    {**params, "components": specs[0].width}
                    for params, specs in zip(candidates, fits)
                ]
            else:
                shared_fits = (
                    self._selected_fits if learner.selects_features else self.data.fits
                )
                fits = [shared_fits] * len(candidates)
        with cached(matrix.batches):
            return search(
                matrix, learner, candidates, fits, options, self.measure, defer_refit
            )

    def _wrapped(
        self, name: str, model: Model, params: Mapping, report: Mapping
    ) -> Classifier:
        data = self.data
        return Classifier(
            name, data.tokenizer, data.feature_names, model, params, report
        )

    def _reported(
        self, name: str, model: Model, params: Mapping, **report: object
    ) -> Classifier:
        report["training_accuracy"] = training_accuracy(self.data.matrix, model)
        return self._wrapped(name, model, params, report)

    def _tuned(self, name: str) -> Classifier:
        if name in ENSEMBLES:
            return self._ensemble(name, self._tuned_committee)
        result = self.tune(name)
        return self._reported(
            name, result.models[NO_FOLD], result.setting, trials=result.trials()
        )

    def _ensemble(self, name: str, members: EnsembleMembers) -> Classifier:
        best = members.best_vote() if name == "voting" else members.best_stack()
        trials = [
            {"members": names, "mean_f05": score}
            for names, score in best.mean_f05.items()
        ]
        log.info("%s candidates: %s", name, trials)
        member_params = [
            members.searches[member].setting for member in best.members.split(",")
        ]
        params = {"members": best.members}
        return self._reported(
            name, best.model, params, trials=trials, member_settings=member_params
        )
