"""The tunable classifiers and their hyperparameter search spaces."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import cycle, islice
from random import Random

from hamsift.models.ada_boost import learn_ada_boost
from hamsift.models.forests import learn_decision_tree, learn_forest
from hamsift.models.gradient_boosting import learn_gradient_boosting
from hamsift.models.kernels import learn_gaussian_svm, learn_polynomial_svm
from hamsift.models.linear import HINGE, LOG, learn_linear
from hamsift.models.parts import Model
from hamsift.models.passes import Hyperparams, TrainingMatrix, TrialGroup
from hamsift.models.stochastic import OPTIMAL, SCHEDULES, learn_stochastic
from hamsift.settings import Settings


@dataclass(frozen=True)
class Learner:
    """A classifier type's training function, hyperparameter sampler and untuned defaults.

    ``learn`` takes trials grouped by the ``shared`` hyperparameter and returns one model per group,
    with a score column for each hyperparameter set. ``costly`` means fitting a group costs more than
    reading the rows. ``small`` means the search keeps the models of every trial. Trials are
    assigned ``variants`` round-robin so that none is skipped, and each is passed to ``draw``.
    """

    learn: Callable[[TrainingMatrix, Sequence[TrialGroup], Settings], list[Model]]
    draw: Callable[..., Hyperparams]
    default: Hyperparams
    shared: str | None = None
    selects_features: bool = True
    costly: bool = False
    small: bool = False
    variants: Sequence[Hyperparams] = ({},)

    def drawn(self, random: Random, num_trials: int) -> list[Hyperparams]:
        return [
            self.draw(random, **variant)
            for variant in islice(cycle(self.variants), num_trials)
        ]


def _sample_log_uniform(random: Random, low: float, high: float) -> float:
    return float(f"{math.exp(random.uniform(math.log(low), math.log(high))):.3g}")


def _sample_penalty_params(random: Random) -> Hyperparams:
    return {"alpha": _sample_log_uniform(random, 0.0001, 0.1)}


def _sample_sgd_params(random: Random, schedule: str) -> Hyperparams:
    sampled = _sample_log_uniform(random, 0.0001, 0.1)
    alpha, eta0 = (sampled, 0.0) if schedule == OPTIMAL else (0.0001, sampled)
    return {"schedule": schedule, "alpha": alpha, "eta0": eta0}


def _sample_tree_params(random: Random) -> Hyperparams:
    min_leaf_size = random.randint(1, 10)
    return {
        "least_leaf": min_leaf_size,
        "least_split": min_leaf_size + random.randint(10, 20),
    }


def _sample_forest_params(random: Random) -> Hyperparams:
    return {"trees": random.randint(100, 500)}


def _sample_boosting_params(random: Random) -> Hyperparams:
    return {"trees": random.randint(10, 1000)}


def _sample_gradient_boosting_params(random: Random) -> Hyperparams:
    return {**_sample_boosting_params(random), "row_share": random.randint(1, 10) / 10}


def _sample_rbf_params(random: Random) -> Hyperparams:
    return {
        "cost": _sample_log_uniform(random, 0.01, 100),
        "gamma": random.randint(1, 100) / 100,
    }


def _sample_polynomial_params(random: Random) -> Hyperparams:
    return {
        "cost": _sample_log_uniform(random, 0.01, 100),
        "degree": random.randint(2, 5),
    }


LEARNERS = {
    "logistic_regression": Learner(
        partial(learn_linear, loss=LOG),
        _sample_penalty_params,
        {"alpha": 0.0001},
        selects_features=False,
        small=True,
    ),
    "linear_svm": Learner(
        partial(learn_linear, loss=HINGE),
        _sample_penalty_params,
        {"alpha": 0.0005},
        small=True,
    ),
    "decision_tree": Learner(
        learn_decision_tree,
        _sample_tree_params,
        {"least_leaf": 5, "least_split": 20},
        "least_leaf",
    ),
    "random_forest": Learner(
        partial(learn_forest, extreme=False), _sample_forest_params, {"trees": 100}
    ),
    "extra_trees": Learner(
        partial(learn_forest, extreme=True), _sample_forest_params, {"trees": 100}
    ),
    "ada_boost": Learner(learn_ada_boost, _sample_boosting_params, {"trees": 200}),
    "gradient_boosting": Learner(
        learn_gradient_boosting,
        _sample_gradient_boosting_params,
        {"trees": 120, "row_share": 1.0},
        "row_share",
        costly=True,
    ),
    "rbf_svm": Learner(
        learn_gaussian_svm,
        _sample_rbf_params,
        {"cost": 1.0, "gamma": 0.3},
        "gamma",
        costly=True,
    ),
    "poly_svm": Learner(
        learn_polynomial_svm,
        _sample_polynomial_params,
        {"cost": 1.0, "degree": 2},
        "degree",
        costly=True,
    ),
}

# Number of SVD components when dimensionality reduction is used instead of feature selection.
MAX_COMPONENTS = 1000
DEFAULT_COMPONENTS = 20

LINEAR_LOSSES = {"logistic_regression": LOG, "linear_svm": HINGE}


def get_learners(settings: Settings) -> dict[str, Learner]:
    """Return ``LEARNERS`` with the linear learners set to use the configured solver."""
    if settings.linear_solver != "sgd":
        return dict(LEARNERS)
    return LEARNERS | {
        name: replace(
            LEARNERS[name],
            learn=partial(learn_stochastic, loss=loss),
            draw=_sample_sgd_params,
            default={"schedule": OPTIMAL, **LEARNERS[name].default, "eta0": 0.0},
            variants=[{"schedule": schedule} for schedule in SCHEDULES],
        )
        for name, loss in LINEAR_LOSSES.items()
    }
