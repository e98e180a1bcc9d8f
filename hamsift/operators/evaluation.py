"""Classifier evaluation from rows of ``model_name``, ``is_spam``, ``predicted`` and scores."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hamsift.functions import measures
from hamsift.functions.measures import is_finite, safe_divide, sigmoid
from hamsift.operators.corpus import has_label
from hamsift.operators.ordering import running_totals
from hamsift.sizing import broadcast_if_small, collect_bounded
from hamsift.storage import materialize

_MIN_PROBABILITY = 2.0**-52
_NUM_SCORE_CUTS = 4096


def read_predictions(outputs: DataFrame) -> DataFrame:
    """Return logged outputs with a valid prediction, converting logits to label and probability."""
    ham, spam = (F.get("logits", i).cast("double") for i in (0, 1))
    log_odds = F.when(
        (F.size("logits") == 2) & is_finite(ham) & is_finite(spam), spam - ham
    )
    predicted, probability, margin = map(F.col, ("predicted", "probability", "margin"))
    cleaned = {
        "predicted": F.when(predicted.isin(0, 1), predicted).otherwise(
            (log_odds > 0).cast("int")
        ),
        "probability": F.when(probability.between(0, 1), probability).otherwise(
            sigmoid(log_odds)
        ),
        "margin": F.when(is_finite(margin), margin),
    }
    return outputs.withColumns(cleaned).where(predicted.isNotNull()).drop("logits")


def true_labels(messages: DataFrame, *extra_cols: Column) -> DataFrame:
    return messages.where(has_label()).select("message_id", "is_spam", *extra_cols)


def align(outputs: DataFrame, labels: DataFrame) -> DataFrame:
    """Deduplicate each model's logged predictions and join them to the true labels."""
    value_cols = ("predicted", "probability", "margin")
    deduped = (
        read_predictions(outputs)
        .select("model_name", "message_id", *value_cols)
        .distinct()
    )
    return deduped.join(labels, "message_id").select(
        "model_name", *labels.columns, *value_cols
    )


def with_ranking_score(predictions: DataFrame) -> DataFrame:
    """Add ``score``: the probability if the model has any, else the margin, else the prediction."""
    predictions = materialize(predictions)
    score_counts = predictions.groupBy("model_name").agg(
        F.count("probability").alias("probabilities"),
        F.count("margin").alias("margins"),
    )
    return predictions.join(broadcast_if_small(score_counts), "model_name").selectExpr(
        *predictions.columns,
        "CASE WHEN probabilities > 0 THEN probability WHEN margins > 0 THEN margin "
        "ELSE double(predicted) END AS score",
    )


def outcomes(predictions: DataFrame) -> DataFrame:
    return predictions.groupBy("model_name").agg(*measures.outcome_counts())


def confusion_cells(counts: DataFrame) -> DataFrame:
    """Unpivot ``outcomes`` into confusion matrix cells, as counts and shares of the true class."""
    return counts.selectExpr(
        "model_name",
        "stack(4, 0, 0, tn, tn + fp, 0, 1, fp, tn + fp, 1, 0, fn, tp + fn, 1, 1, tp, tp + fn) "
        "AS (is_spam, predicted, cell_rows, class_rows)",
    ).select(
        *("model_name", "is_spam", "predicted", "cell_rows"),
        safe_divide(F.col("cell_rows"), F.col("class_rows"), 0.0).alias("class_share"),
    )


def class_report(counts: DataFrame) -> DataFrame:
    """Compute per-class, macro and weighted precision, recall and F1 from ``outcomes``.

    Undefined values are reported as NaN and excluded from the averages.
    """
    scores = {
        "precision_score": measures.precision(None),
        "recall_score": measures.recall(None),
        "f1_score": measures.f1(None),
    }
    weight = F.expr("if(entry = 'weighted avg', tp + fn, 1)")
    means = [
        safe_divide(
            F.sum(score * weight), F.sum(F.when(score.isNotNull(), weight))
        ).alias(name)
        for name, score in scores.items()
    ]
    return (
        counts.select(
            "model_name",
            measures.accuracy().alias("accuracy"),
            F.expr(
                "stack(2, 'Ham', tn, fn, fp, 'Spam', tp, fp, fn) AS (positive, tp, fp, fn)"
            ),
        )
        .selectExpr(
            "*", "explode(array(positive, 'macro avg', 'weighted avg')) AS entry"
        )
        .groupBy("model_name", "entry")
        .agg(
            *means,
            F.expr("sum(tp + fn) AS support"),
            F.max("accuracy").alias("accuracy"),
        )
    )


def _class_counts() -> list[Column]:
    return [
        F.expr("count_if(is_spam = 1) AS spam"),
        F.expr("count_if(is_spam = 0) AS ham"),
    ]


def compute_pr_curve(scored: DataFrame) -> DataFrame:
    """Compute spam precision and recall at each distinct score; ``spam`` counts its spam rows."""
    counts = (
        scored.where("score IS NOT NULL")
        .groupBy("model_name", F.col("score").alias("threshold"))
        .agg(*_class_counts())
        .selectExpr(
            "model_name",
            "1L AS point_no",
            "threshold",
            "spam AS tp",
            "ham AS fp",
            "spam",
        )
    )
    return running_totals(
        counts, "model_name", "threshold", ("point_no", "tp", "fp")
    ).select(
        *("model_name", "point_no", "threshold", "tp", "fp"),
        measures.precision().alias("spam_precision"),
        safe_divide(F.col("tp"), F.col("tp_total")).alias("spam_recall"),
        "spam",
    )


def average_precision(pr_curve: DataFrame) -> DataFrame:
    """Return each model's stepwise area under its ``compute_pr_curve`` output; NaN without spam."""
    area = safe_divide(F.expr("sum(spam_precision * spam)"), F.sum("spam"))
    return pr_curve.groupBy("model_name").agg(area.alias("average_precision"))


def summarize(counts: DataFrame, pr_curve: DataFrame) -> DataFrame:
    """Compute accuracy, F0.5 and average precision from ``outcomes`` and ``compute_pr_curve``."""
    metrics = {"accuracy": measures.accuracy(), "spam_f05": measures.f05()}
    return counts.withColumns(metrics).join(average_precision(pr_curve), "model_name")


def _score_bucket(scored: DataFrame) -> Column:
    """Bucket rows by quantiles of their model's spam scores; odd buckets hold exact cut points."""
    percentages = f"array({', '.join(f'{i / _NUM_SCORE_CUTS}D' for i in range(_NUM_SCORE_CUTS + 1))})"
    quantiles = (
        scored.where("is_spam = 1")
        .groupBy("model_name")
        .agg(
            F.expr(
                f"percentile_approx(score, {percentages}, {10 * _NUM_SCORE_CUTS}) AS cuts"
            )
        )
        .select("model_name", F.explode(F.array_distinct("cuts")))
    )
    cuts_pdf = pd.DataFrame(
        collect_bounded(quantiles, "score cuts"), columns=["model", "cut"]
    )
    cuts_bc = scored.sparkSession.sparkContext.broadcast(
        {model: np.unique(values) for model, values in cuts_pdf.groupby("model").cut}
    )

    @F.pandas_udf("bigint")
    def assign_buckets(models: pd.Series, scores: pd.Series) -> pd.Series:
        buckets = np.zeros(len(scores), np.int64)
        for model, row_idx in models.groupby(models).indices.items():
            edges = cuts_bc.value.get(model, np.empty(0))
            values = scores.to_numpy()[row_idx]
            buckets[row_idx] = edges.searchsorted(values) + edges.searchsorted(
                values, "right"
            )
        return pd.Series(buckets)

    return assign_buckets("model_name", "score")


def estimate_average_precision(scored: DataFrame) -> DataFrame:
    """Estimate average precision from a histogram to avoid a full sort.

    Cut points are quantiles of each model's spam scores, so they adapt to skewed distributions.
    Scores equal to a cut point get their own bucket and contribute exactly. Any other bucket holds
    at most about 1/4,096 of the spam and is approximated by the precision at its midpoint.
    """
    scored = scored.where("score IS NOT NULL")
    window = Window.partitionBy("model_name").orderBy(F.desc("bucket"))
    remaining_fraction = F.expr("if(bucket % 2 = 1, 0, (spam - 1) / (2 * spam))")
    return (
        scored.groupBy("model_name", _score_bucket(scored).alias("bucket"))
        .agg(*_class_counts())
        .withColumns(
            {"tp": F.sum("spam").over(window), "fp": F.sum("ham").over(window)}
        )
        .withColumn("rest", F.when(F.col("spam") > 0, remaining_fraction))
        .withColumns(
            {"tp": F.expr("tp - rest * spam"), "fp": F.expr("fp - rest * ham")}
        )
        .groupBy("model_name")
        .agg(
            F.expr("sum(spam + ham) AS scored_rows"),
            F.sum("spam").alias("spam_rows"),
            safe_divide(
                F.sum(measures.precision(None) * F.col("spam")), F.sum("spam")
            ).alias("average_precision"),
        )
    )


def compute_mean_losses(predictions: DataFrame) -> DataFrame:
    """Average log loss over rows with a probability, and hinge loss over rows with a margin."""
    true_prob = F.expr("if(is_spam = 1, probability, 1 - probability)")
    clipped = F.least(
        F.greatest(true_prob, F.lit(_MIN_PROBABILITY)), F.lit(1 - _MIN_PROBABILITY)
    )
    hinge = F.expr("greatest(0, 1 - (2 * is_spam - 1) * margin)")
    return predictions.groupBy("model_name").agg(
        F.count("probability").alias("probability_rows"),
        F.avg(F.when(F.col("probability").isNotNull(), -F.ln(clipped))).alias(
            "log_loss"
        ),
        F.count("margin").alias("margin_rows"),
        F.avg(F.when(F.col("margin").isNotNull(), hinge)).alias("hinge_loss"),
    )
