"""Jobs that compare tokens and messages by their embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hamsift.models.weight_tables import filter_by_model
from hamsift.operators import grouping, similarity
from hamsift.operators.corpus import has_label
from hamsift.operators.neighbours import VectorIndex
from hamsift.plans.sequences import VOCABULARY_MODEL
from hamsift.settings import DEFAULTS, Settings
from hamsift.sources.tables import read_repartitioned, read_table
from hamsift.storage import workspace

__all__ = [
    "label_spreading",
    "message_clusters",
    "nearest_labelled_messages",
    "similar_message_pairs",
    "token_cosine_pairs",
    "top_feature_similarity",
]

TOKEN_VECTOR_SIZE, CLOSE_TOKENS = 128, 0.8
MESSAGE_VECTOR_SIZE, CLOSE_MESSAGES = 64, 0.9
# False negative rate of the sketch filter for message pairs exactly at the similarity threshold.
MISS_RATE = 0.001


def top_feature_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise cosine similarities of the saved linear SVM's top ham and spam words."""
    weights_df = filter_by_model(
        read_table(spark, data_dir, "saved_features"), VOCABULARY_MODEL
    )
    top_words_df = similarity.select_top_words(weights_df)
    vectors_df = read_table(spark, data_dir, "token_vectors")
    return similarity.word_similarities(top_words_df, vectors_df, TOKEN_VECTOR_SIZE)


def token_cosine_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of vocabulary tokens with similar embeddings, using exact search."""
    vectors_df = read_table(spark, data_dir, "token_vectors")
    pairs_df = similarity.find_similar_pairs(
        vectors_df, TOKEN_VECTOR_SIZE, CLOSE_TOKENS
    )
    return pairs_df.selectExpr("a.token AS token_a", "b.token AS token_b", "similarity")


def similar_message_pairs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find similar message pairs by approximate search, and flag whether their labels match."""
    vectors_df = read_repartitioned(spark, data_dir, "message_vectors")
    pairs_df = similarity.find_similar_pairs(
        vectors_df, MESSAGE_VECTOR_SIZE, CLOSE_MESSAGES, MISS_RATE, settings.seed
    )
    return pairs_df.selectExpr(
        "a.vector_id AS id_a",
        "b.vector_id AS id_b",
        "similarity",
        "if(a.is_spam IN (0, 1) AND b.is_spam IN (0, 1), a.is_spam = b.is_spam, NULL) same_label",
    )


def message_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Form two clusters by cosine similarity to check if ham and spam separate without labels."""
    vectors_df = read_repartitioned(spark, data_dir, "message_vectors")
    return grouping.cluster_two_means(
        vectors_df, MESSAGE_VECTOR_SIZE, settings.seed
    ).drop("embedding")


def label_spreading(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Iteratively propagate known labels to messages with similar embeddings."""
    vectors_df = read_repartitioned(spark, data_dir, "message_vectors")
    propagated_df = grouping.propagate_labels(
        vectors_df, MESSAGE_VECTOR_SIZE, CLOSE_MESSAGES, MISS_RATE, settings.seed
    )
    return propagated_df.select("vector_id", "spread_label", "round_no")


def nearest_labelled_messages(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
    neighbours: int = 5,
    recall: float = 0.95,
) -> DataFrame:
    """Find each unlabelled message's nearest labelled neighbours and predict by majority vote.

    The labelled embeddings are indexed once; an existing index in the work directory is reused.
    """
    vectors_df = read_repartitioned(spark, data_dir, "message_vectors")
    output = workspace(spark, work_dir) / "labelled_vectors"
    if not output.finished:
        VectorIndex.build(
            vectors_df.filter(has_label()), MESSAGE_VECTOR_SIZE, output, settings.seed
        )
    neighbours_df = VectorIndex.load(output).nearest(
        vectors_df.filter(~has_label()), neighbours, recall
    )
    spam_votes = "size(filter(neighbours, one -> one.is_spam = 1))"
    return neighbours_df.selectExpr(
        "vector_id",
        "posexplode(neighbours) AS (at, one)",
        f"int(2 * {spam_votes} > size(neighbours)) AS predicted",
    ).selectExpr(
        "vector_id",
        "at + 1 AS place",
        "one.vector_id AS neighbour_id",
        "one.similarity AS similarity",
        "one.is_spam AS neighbour_label",
        "predicted",
    )
