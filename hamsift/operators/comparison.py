"""Rank classifiers, analyze their disagreements and evaluate majority-vote ensembles."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hamsift.functions import measures
from hamsift.storage import Output

# Leaderboard metrics, in priority order.
_METRIC_COLUMNS = ("spam_precision", "spam_f1", "accuracy")
_SHORTLIST_SIZE = 3


def leaderboard(confusion_counts: DataFrame) -> DataFrame:
    """Rank models from their confusion counts, one row per model.

    The three models closest to the best values across all metrics are shortlisted, and the one with
    the highest precision wins. This prevents a model from winning by flagging almost nothing.
    """
    window = Window.partitionBy()
    distance = sum(
        (F.max(name).over(window) - F.col(name)) ** 2 for name in _METRIC_COLUMNS
    )
    dist_rank = F.row_number().over(
        window.orderBy(F.asc_nulls_last("distance"), "model_name")
    )
    sort_keys = map(F.desc, ("shortlisted", *_METRIC_COLUMNS))
    final_rank = F.row_number().over(window.orderBy(*sort_keys, "model_name"))
    return (
        confusion_counts.select(
            "model_name",
            measures.precision(None).alias("spam_precision"),
            measures.f1(None).alias("spam_f1"),
            measures.accuracy().alias("accuracy"),
        )
        .withColumn("distance", distance)
        .withColumn(
            "shortlisted",
            F.col("distance").isNotNull() & (dist_rank <= _SHORTLIST_SIZE),
        )
        .withColumn("is_best", F.col("shortlisted") & (final_rank == 1))
        .fillna(measures.NAN, [*_METRIC_COLUMNS, "distance"])
    )


def winner(scores: DataFrame) -> str | None:
    """Return the name of the leaderboard's best model, or None if no model predicted spam."""
    best = scores.filter("is_best").first()
    return best and best.model_name


def publish_leaderboard(confusion_counts: DataFrame, output: Output) -> DataFrame:
    """Write the score table and ``best_model``, the single source of truth for the winner."""
    scores = (output / "scores").write(leaderboard(confusion_counts))
    (output / "best_model").write_json({"model_name": winner(scores)})
    return scores


def disagreements(
    predictions: DataFrame, model: str | None, challenger: str
) -> DataFrame:
    """Return the messages two models disagree on, with ``size_words`` and the correct model."""
    is_correct = F.col("predicted") == F.col("is_spam")
    return (
        predictions.filter(F.col("model_name").isin(model, challenger))
        .groupBy("message_id", "is_spam", "size_words")
        .agg(
            F.count_if(is_correct & (F.col("model_name") == challenger)).alias(
                "rival_right"
            ),
            (F.min("predicted") < F.max("predicted")).alias("differ"),
        )
        .filter("differ")
        .select(
            "message_id",
            F.lit(model).cast("string").alias("best_model"),
            "is_spam",
            F.when(F.col("rival_right") > 0, challenger)
            .otherwise(model)
            .alias("right_model"),
            "size_words",
        )
    )


def pairwise_disagreement(predictions: DataFrame) -> DataFrame:
    """For each model pair, count the disagreements each side wins and their mean message length.

    Messages are first aggregated by correctness pattern, which has one entry per model. Only the
    distinct patterns are exploded into model pairs.
    """
    correctness = F.expr("struct(model_name, predicted = is_spam AS is_right)")
    patterns = (
        predictions.groupBy("message_id", "size_words")
        .agg(F.sort_array(F.collect_list(correctness)).alias("verdicts"))
        .groupBy("verdicts")
        .agg(
            F.count("*").alias("messages"),
            F.count("size_words").alias("texts"),
            F.sum("size_words").alias("words"),
        )
    )
    wins = {"a": "a.is_right AND NOT b.is_right", "b": "b.is_right AND NOT a.is_right"}
    return (
        patterns.selectExpr("*", "posexplode(verdicts) AS (at, a)")
        .selectExpr("*", "explode(slice(verdicts, at + 2, size(verdicts))) AS b")
        .groupBy(
            F.col("a.model_name").alias("model_a"),
            F.col("b.model_name").alias("model_b"),
        )
        .agg(
            F.sum("messages").alias("shared_rows"),
            *(
                F.expr(f"sum(if({won}, messages, 0)) AS {side}_right")
                for side, won in wins.items()
            ),
            *(
                F.expr(
                    f"try_divide(sum(if({won}, words, 0)), sum(if({won}, texts, 0))) "
                    f"AS {side}_mean_words"
                )
                for side, won in wins.items()
            ),
        )
    )


def evaluate_majority_votes(
    predictions: DataFrame,
    voters: Sequence[str],
    ensemble_size: int = 3,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute confusion counts and F0.5 for every majority vote of ``ensemble_size`` voters.

    All ensembles are evaluated in a single aggregation, each on the messages for which all of its
    members have a prediction.
    """
    voters = sorted(voters)
    pivoted_df = (
        predictions.filter(F.col("model_name").isin(voters))
        .groupBy(*by, "message_id", "is_spam")
        .agg(
            *(
                F.max(F.when(F.col("model_name") == voter, F.col("predicted"))).alias(
                    f"vote_{i}"
                )
                for i, voter in enumerate(voters)
            )
        )
    )
    ensemble_aggs = []
    for members in combinations(range(len(voters)), ensemble_size):
        majority = (
            f"int(2 * ({' + '.join(f'vote_{i}' for i in members)}) > {ensemble_size})"
        )
        name = F.lit(",".join(voters[i] for i in members)).alias("members")
        ensemble_aggs.append(F.struct(name, *measures.outcome_counts(majority)))
    return (
        pivoted_df.groupBy(*by)
        .agg(F.array(*ensemble_aggs).alias("votes"))
        .select(*by, F.inline("votes"))
        .withColumn("spam_f05", measures.f05())
    )
