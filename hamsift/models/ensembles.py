"""Voting and stacking ensembles of the support vector machines and forests.

Each member is fitted once per fold. Candidate ensembles are then evaluated on the members'
out-of-fold scores without refitting. Only the members of the best ensemble need to be refitted on
the full dataset.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hamsift.functions.measures import predict_label
from hamsift.models.classifier import MemberScores, map_count_vectors
from hamsift.models.criteria import f05
from hamsift.models.linear import LOG, LinearProblem, fit_linear
from hamsift.models.parts import Model, Predictor, Selection
from hamsift.models.passes import FitSpec, TrainingMatrix
from hamsift.models.sparse import SparseRows
from hamsift.models.tuning import HyperparamSearch, held_out_outcomes
from hamsift.operators.comparison import evaluate_majority_votes
from hamsift.operators.features import NO_FOLD
from hamsift.session import map_concurrently
from hamsift.storage import materialize

MEMBERS = ("extra_trees", "linear_svm", "poly_svm", "random_forest", "rbf_svm")

_STACK_TOLERANCE = 1e-4


@dataclass(frozen=True, eq=False)
class MajorityVote(Predictor):
    """Counts the members whose score exceeds their threshold."""

    thresholds: np.ndarray
    score_name = "spam_votes"

    def scores(self, inputs: np.ndarray) -> np.ndarray:
        return (inputs > self.thresholds).sum(1, keepdims=True, dtype=float)


@dataclass(frozen=True)
class _OutOfFoldScorer:
    """Scores each row using the member models trained with its fold held out."""

    members: Mapping[int, MemberScores]

    def __call__(self, counts: SparseRows, folds: np.ndarray) -> np.ndarray:
        scores = np.zeros((len(counts), len(MEMBERS)))
        for fold in np.unique(folds):
            row_indices = np.flatnonzero(folds == fold)
            scores[row_indices] = self.members[fold](counts[row_indices])
        return scores


class Ensemble(NamedTuple):
    members: str
    model: Model
    mean_f05: dict[str, float]


class EnsembleMembers:
    """Fitted member models keyed by name, with their out-of-fold scores for all rows."""

    def __init__(
        self, matrix: TrainingMatrix, searches: Mapping[str, HyperparamSearch]
    ) -> None:
        self.searches = searches
        self.models = {name: search.fold_models for name, search in searches.items()}
        self.folds = list(self.models[MEMBERS[0]])
        scorer = _OutOfFoldScorer(
            {fold: self._scores_of(MEMBERS, fold) for fold in self.folds}
        )
        scores = map_count_vectors(
            matrix.rows.sparkSession, matrix.width, scorer, "fold"
        )
        member_indices = F.lit(list(range(len(MEMBERS))))
        scores_df = matrix.rows.withColumns(
            {"counts": scores, "columns": member_indices}
        )
        self.matrix = replace(matrix, rows=materialize(scores_df), width=len(MEMBERS))

    def _scores_of(self, names: Sequence[str], fold: int) -> MemberScores:
        return MemberScores(tuple(self.models[name][fold] for name in names))

    def _refitted(self, names: Sequence[str]) -> MemberScores:
        spark = self.matrix.rows.sparkSession
        searches = map(self.searches.get, names)
        return MemberScores(
            tuple(
                map_concurrently(spark, lambda search: search.models[NO_FOLD], searches)
            )
        )

    def out_of_fold_scores(self) -> DataFrame:
        thresholds = F.lit(
            [self.models[name][self.folds[0]].threshold for name in MEMBERS]
        )
        key_cols = ("message_id", "fold", "is_spam")
        member_idx = F.col("member")
        exploded_df = self.matrix.rows.select(
            *key_cols, F.posexplode("counts").alias("member", "score")
        )
        return exploded_df.select(
            F.lit(list(MEMBERS))[member_idx].alias("model_name"),
            *key_cols,
            "score",
            predict_label(F.col("score") - thresholds[member_idx]).alias("predicted"),
        )

    def best_vote(self) -> Ensemble:
        """Return the three-member majority vote with the highest mean F0.5 across folds."""
        metrics_df = evaluate_majority_votes(
            self.out_of_fold_scores(), MEMBERS, by=["fold"]
        )
        mean_f05: dict[str, float] = {}
        for members, _, score in sorted(
            metrics_df.select("members", "fold", "spam_f05").collect()
        ):
            mean_f05[members] = mean_f05.get(members, 0) + score / len(self.folds)
        members = max(mean_f05, key=mean_f05.get)
        scorer = self._refitted(members.split(","))
        majority_vote = MajorityVote(
            np.array([member.threshold for member in scorer.members])
        )
        return Ensemble(members, Model((scorer,), majority_vote), mean_f05)

    def best_stack(self) -> Ensemble:
        """Return the best two-member stack, using class-weighted logistic regression on scores."""
        pairs = list(combinations(range(len(MEMBERS)), 2))
        num_rows = self.matrix.size
        problems = {
            (fold, pair): LinearProblem(
                FitSpec(fold, num_rows, 2, (Selection(np.array(pair)),)), [1 / num_rows]
            )
            for fold in (NO_FOLD, *self.folds)
            for pair in pairs
        }
        solutions = fit_linear(
            self.matrix, [*problems.values()], LOG, tolerance=_STACK_TOLERANCE
        )
        meta_models = {
            key: solution.model for key, solution in zip(problems, solutions)
        }
        fold_models = [
            (fold, meta_models[fold, pair]) for fold in self.folds for pair in pairs
        ]
        confusion_counts = np.reshape(
            held_out_outcomes(self.matrix, fold_models), (len(self.folds), -1, 4)
        )
        mean_f05 = f05(confusion_counts).mean(0)
        names = [",".join(MEMBERS[member_idx] for member_idx in pair) for pair in pairs]
        best_idx = int(mean_f05.argmax())
        scorer = self._refitted(names[best_idx].split(","))
        model = Model((scorer,), meta_models[NO_FOLD, pairs[best_idx]].predictor)
        return Ensemble(names[best_idx], model, dict(zip(names, mean_f05.tolist())))
