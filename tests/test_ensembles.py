"""Tests for selecting an ensemble from its members' hyperparameter searches."""

from __future__ import annotations

from dataclasses import replace

import numpy as np

from hamsift import Settings
from hamsift.models.ensembles import MEMBERS, EnsembleMembers
from hamsift.models.learners import LEARNERS
from hamsift.models.linear import Linear
from hamsift.models.parts import Model
from hamsift.models.passes import FitSpec
from hamsift.models.tuning import search
from hamsift.operators.features import NO_FOLD
from tests.test_learners import X, Y, matrix_of


def test_only_best_voting_ensemble_members_are_refitted_on_full_data(spark):
    matrix, refitted = matrix_of(spark, X, Y), []
    fits = [FitSpec(fold, *X.shape) for fold in (NO_FOLD, 0, 1, 2)]

    def run_search(name: str):
        def fake_learn(_, trials, options):
            refitted.extend(name for fit, _ in trials if fit.left_out == NO_FOLD)
            fold_markers = (np.array([float(fit.left_out)]) for fit, _ in trials)
            return [
                Model((), Linear(np.ones((9, 1)), marker, "margin"))
                for marker in fold_markers
            ]

        learner = replace(LEARNERS["linear_svm"], learn=fake_learn)
        return search(
            matrix, learner, [learner.default], [fits], Settings(), defer_refit=True
        )

    ensemble = EnsembleMembers(matrix, {name: run_search(name) for name in MEMBERS})
    assert (
        ensemble.out_of_fold_scores().count() == len(MEMBERS) * len(Y) and not refitted
    )
    vote = ensemble.best_vote()
    assert [
        member.predictor.intercepts[0] for member in vote.model.steps[0].members
    ] == [NO_FOLD] * 3
    assert set(ensemble.searches[refitted[0]].models) == {NO_FOLD, 0, 1, 2}
    assert sorted(refitted) == vote.members.split(",")
