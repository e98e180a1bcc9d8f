"""Linear classifiers stored as a table of ``model_name``, ``feature_name``, ``idf`` and ``weight``.

A null weight marks a feature dropped by feature selection; it still contributes to the L2 norm of
a message's TF-IDF vector.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hamsift.functions.measures import predict_label, safe_divide, sigmoid
from hamsift.models.classifier import Classifier, get_selected_feature_names
from hamsift.models.explain import coefficients
from hamsift.models.linear import Linear
from hamsift.models.parts import Model, Selection, UnitTfIdf
from hamsift.operators.corpus import as_message_table, usable, drop_null_messages
from hamsift.operators.features import INTERCEPT, feature_counts
from hamsift.operators.tokens import Tokenizer
from hamsift.sizing import broadcast_if_small, collect_bounded, small_table
from hamsift.sources.tables import SCHEMAS

# The only model in a weight table whose margins are log odds.
PROBABILISTIC_MODEL = "logistic_regression"


def model_names(weights: DataFrame) -> list[str]:
    names = collect_bounded(weights.select("model_name").distinct(), "saved models")
    return sorted(name for (name,) in names)


def filter_by_model(weights: DataFrame, model_name: str) -> DataFrame:
    return weights.filter(F.col("model_name") == model_name)


def score_all(
    messages: DataFrame,
    weights: DataFrame,
    tokenizer: Tokenizer,
    keys: Sequence[str] = ("message_id",),
) -> DataFrame:
    """Score each message with every model in one join; ``keys`` must uniquely identify a message.

    Every message and model has an intercept row, so they join even if they share no other feature.
    """
    intercepts = weights.select(
        "model_name", F.lit(INTERCEPT).alias("feature_name")
    ).distinct()
    all_weights = weights.unionByName(intercepts, allowMissingColumns=True)
    is_intercept = F.col("feature_name") == INTERCEPT
    tf_idf = F.expr("occurrences * idf")
    dot_product = F.sum(F.when(~is_intercept, tf_idf * F.col("weight")))
    l2_norm = F.sqrt(F.sum(F.when(~is_intercept, tf_idf * tf_idf)))
    intercept = F.zeroifnull(F.sum(F.when(is_intercept, F.col("weight"))))
    probability = F.when(
        F.col("model_name") == PROBABILISTIC_MODEL, sigmoid(F.col("margin"))
    )
    analyzed = tokenizer.analyze(drop_null_messages(messages).select(*keys, "message"))
    return (
        feature_counts(analyzed, *keys)
        .join(broadcast_if_small(all_weights), "feature_name")
        .groupBy("model_name", *keys)
        .agg((safe_divide(dot_product, l2_norm, 0.0) + intercept).alias("margin"))
        .withColumns(
            {"predicted": predict_label(F.col("margin")), "probability": probability}
        )
    )


def evaluate_accuracy(
    labelled: DataFrame | Sequence[tuple[str, int]],
    weights: DataFrame,
    tokenizer: Tokenizer,
) -> DataFrame:
    """Compute each model's accuracy on a message table or a list of (text, label) pairs."""
    labelled = as_message_table(weights.sparkSession, labelled)
    return (
        score_all(usable(labelled), weights, tokenizer, ("message_id", "is_spam"))
        .unionByName(weights.select("model_name"), allowMissingColumns=True)
        .groupBy("model_name")
        .agg(
            F.count("predicted").alias("tested_rows"),
            F.expr("count_if(predicted = is_spam) AS right_rows"),
        )
        .withColumn("accuracy", safe_divide(F.col("right_rows"), F.col("tested_rows")))
    )


def to_classifier(
    weights: DataFrame,
    model_name: str,
    tokenizer: Tokenizer,
    keep_dropped: bool = False,
) -> Classifier:
    """Load one model as a classifier. With ``keep_dropped``, null weights become zeros."""
    rows = collect_bounded(filter_by_model(weights, model_name), "saved features")
    if not rows:
        raise LookupError(f"no saved model {model_name!r}, only {model_names(weights)}")
    features = {row.feature_name: (row.idf or 0.0, row.weight) for row in rows}
    intercept = features.pop(INTERCEPT, (None, None))[1] or 0.0
    # An intercept-only model gets a placeholder feature that never occurs.
    names = sorted(features) or [""]
    idf, coefs = zip(*(features.get(name, (0.0, 0.0)) for name in names))
    selected_indices = [
        i for i, coef in enumerate(coefs) if keep_dropped or coef is not None
    ]
    predictor = Linear(
        np.array([coefs[i] or 0.0 for i in selected_indices]).reshape(-1, 1),
        np.array([intercept]),
        "probability" if model_name == PROBABILISTIC_MODEL else "margin",
    )
    steps = UnitTfIdf(np.array(idf)), Selection(np.array(selected_indices, int))
    return Classifier(model_name, tokenizer, names, Model(steps, predictor))


def to_table(classifier: Classifier) -> DataFrame:
    """Convert a linear classifier to a weight table."""
    weights = coefficients(classifier)
    steps = classifier.model.steps
    index = next(i for i, step in enumerate(steps) if isinstance(step, UnitTfIdf))
    features = zip(
        get_selected_feature_names(steps[:index], classifier.feature_names),
        steps[index].idf.tolist(),
    )
    rows = [(classifier.name, name, idf, weights.get(name)) for name, idf in features]
    rows.append(
        (classifier.name, INTERCEPT, None, classifier.model.predictor.intercepts.item())
    )
    return small_table(classifier.tokenizer.spark, rows, SCHEMAS["saved_features"])
