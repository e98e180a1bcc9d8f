"""Scoring and self-contained persistence for trained text classifiers."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsift.functions.measures import predict_label, sigmoid
from hamsift.functions.vectors import to_list_array
from hamsift.models.parts import LeadingComponents, Model, Serializable, Selection, Step
from hamsift.models.sparse import SparseRows
from hamsift.operators.corpus import drop_null_messages
from hamsift.operators.tokens import Tokenizer
from hamsift.sizing import broadcast_model
from hamsift.storage import Location, Output


def map_count_vectors(
    spark: SparkSession,
    num_features: int,
    batch_fn: Callable[..., np.ndarray],
    *extra_cols: str,
) -> Column:
    """Apply ``batch_fn`` to batches of count vectors and ``extra_cols``; return an array column."""
    broadcast_fn = broadcast_model(spark, batch_fn)

    @F.arrow_udf("array<double>")
    def transform_batch(*arrays: pa.Array) -> pa.Array:
        columns, counts, *extras = arrays
        rows = SparseRows.from_arrow(columns, counts, num_features)
        return to_list_array(
            broadcast_fn.value(rows, *(array.to_numpy() for array in extras))
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call.
    return transform_batch.asNondeterministic()("columns", "counts", *extra_cols)


def get_selected_feature_names(
    steps: Sequence[Step], feature_names: Sequence[str]
) -> list[str]:
    """Return the feature names that remain after all feature selection steps."""
    names = list(feature_names)
    for step in steps:
        if isinstance(step, Selection):
            names = [names[column] for column in step.columns]
    return names


@dataclass(frozen=True, eq=False)
class MemberScores(Serializable):
    """A step that outputs one score column per member model."""

    members: tuple[Model, ...]

    def __call__(self, counts: SparseRows) -> np.ndarray:
        return np.column_stack([member.score(counts) for member in self.members])


@dataclass(frozen=True)
class Classifier:
    """A model bundled with its tokenizer, feature names, hyperparameters and training report."""

    name: str
    tokenizer: Tokenizer
    feature_names: Sequence[str]
    model: Model
    setting: Mapping[str, Any] = field(default_factory=dict)
    report: Mapping[str, Any] = field(default_factory=dict)

    @property
    def score_name(self) -> str:
        return self.model.predictor.score_name

    @property
    def is_reduced(self) -> bool:
        """Whether the model uses SVD components instead of named features."""
        return any(isinstance(step, LeadingComponents) for step in self.model.steps)

    def used_features(self) -> list[str]:
        """Return the features selected by the model or by any of its ensemble members."""
        first_step = self.model.steps[0]
        models = (
            first_step.members if isinstance(first_step, MemberScores) else [self.model]
        )
        used = set().union(
            *(
                get_selected_feature_names(model.steps, self.feature_names)
                for model in models
            )
        )
        return [name for name in self.feature_names if name in used]

    def score(self, messages_df: DataFrame) -> DataFrame:
        """Replace ``message`` with ``predicted`` and the score column, dropping null messages.

        Requires no shuffle, so it also works on streaming DataFrames.
        """
        scored_df = with_scores([self], messages_df)
        score = F.col("scores")[0]
        predicted = predict_label(score, self.model.threshold)
        return scored_df.withColumns(
            {"predicted": predicted, self.score_name: score}
        ).drop("scores")

    def spam_probability(self) -> Column:
        """Return the spam probability for the output of ``score``; null for margins and votes."""
        if self.score_name == "log_odds":
            return sigmoid(F.col("log_odds"))
        return (
            F.col("probability")
            if self.score_name == "probability"
            else F.expr("double(NULL)")
        )

    def write_to(self, model_dir: Location) -> None:
        self.tokenizer.save(model_dir / "tokenizer")
        (model_dir / "features.json").write_json(list(self.feature_names))
        (model_dir / "model.npz").write_bytes(self.model.to_bytes())
        metadata = {"name": self.name, "setting": self.setting, "report": self.report}
        (model_dir / "about.json").write_json(metadata)

    def save(self, output: Output) -> None:
        """Save as a new version of ``output``. On failure, the previous version stays current."""
        with output.new_version() as version:
            self.write_to(version)

    @classmethod
    def load(cls, output: Output) -> Classifier:
        model_dir = output.current
        return cls(
            tokenizer=Tokenizer.load(model_dir / "tokenizer"),
            feature_names=(model_dir / "features.json").read_json(),
            model=Serializable.from_bytes((model_dir / "model.npz").read_bytes()),
            **(model_dir / "about.json").read_json(),
        )


def load_saved_params(output: Output) -> Mapping[str, Any] | None:
    """Read saved hyperparameters without loading the model; return None if nothing is saved."""
    return (
        (output.current / "about.json").read_json()["setting"]
        if output.finished
        else None
    )


def with_scores(classifiers: Sequence[Classifier], messages_df: DataFrame) -> DataFrame:
    """Replace ``message`` with a ``scores`` array, sending text to Python once for all models."""
    models = [
        (pa.array(clf.feature_names, pa.string()), clf.model) for clf in classifiers
    ]
    broadcast_models = broadcast_model(messages_df.sparkSession, models)

    def score_batch(features: pa.Array) -> pa.Array:
        scores = [
            model.score(SparseRows.from_features(features, names))
            for names, model in broadcast_models.value
        ]
        return to_list_array(np.column_stack(scores))

    scored_df = classifiers[0].tokenizer.analyze(
        drop_null_messages(messages_df), score_batch, "array<double>"
    )
    return scored_df.drop("matches").withColumnRenamed("features", "scores")


def predict_with_all(
    classifiers: Sequence[Classifier], messages_df: DataFrame
) -> DataFrame:
    """Return ``predicted`` and ``score`` for each message and ``model_name``.

    All classifiers must share the same tokenizer.
    """
    model_name = F.lit([classifier.name for classifier in classifiers])[F.col("at")]
    threshold = F.lit([classifier.model.threshold for classifier in classifiers])[
        F.col("at")
    ]
    return (
        with_scores(classifiers, messages_df)
        .select("*", F.posexplode_outer("scores").alias("at", "score"))
        .withColumns(
            {
                "model_name": model_name,
                "predicted": predict_label(F.col("score") - threshold),
            }
        )
        .drop("scores", "at")
    )
