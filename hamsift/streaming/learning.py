"""Incremental naive Bayes training from a stream of labels that may be corrected later."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hamsift.models import naive_bayes
from hamsift.models.sparse import SparseRows
from hamsift.operators.corpus import usable
from hamsift.operators.tokens import Tokenizer
from hamsift.sizing import broadcast_model, collect_bounded
from hamsift.storage import Output, materialize
from hamsift.streaming.sinks import (
    UpsertTable,
    batch_output,
    checkpointed_writer,
    last_committed_batch,
)


def build_label_features(
    updates: DataFrame, tokenizer: Tokenizer, feature_names: list[str]
) -> DataFrame:
    """Return ``message_id`` and a ``label`` struct: timestamp, update ID, class and feature counts.

    Later labels compare greater. Only features in ``feature_names`` are kept; the text is dropped.
    """
    vocabulary = broadcast_model(
        updates.sparkSession, pa.array(feature_names, pa.string())
    )

    def filter_to_vocabulary(features: pa.ListArray) -> pa.ListArray:
        rows = SparseRows.from_features(features, vocabulary.value)
        field_arrays = vocabulary.value.take(rows.columns), rows.values.astype(int)
        entries = pa.StructArray.from_arrays(field_arrays, ["name", "occurrences"])
        return pa.ListArray.from_arrays(rows.starts, entries)

    label = F.struct("labelled_at", "update_id", "is_spam", "features").alias("label")
    return tokenizer.analyze(usable(updates), filter_to_vocabulary).select(
        "message_id", label
    )


@dataclass(frozen=True)
class IncrementalNaiveBayes:
    """Naive Bayes counts, seeded from ``initial`` and saved after each micro-batch of ``updates``.

    A separate table stores each message's current label. Each batch adds the counts for new or more
    recent labels and subtracts those of the labels they replace. It always builds on the previous
    batch's tables, so replaying a batch is idempotent.
    """

    updates: DataFrame
    output: Output
    initial: DataFrame
    tokenizer: Tokenizer

    def _counts_after(self, batch_id: int | None) -> DataFrame:
        if batch_id is None or batch_id < 0:
            return self.initial
        return batch_output(self.output, batch_id).read()

    def _apply(self, labels: DataFrame, batch_id: int) -> None:
        label_table = UpsertTable(labels, self.output / "labels", ["message_id"])
        latest = materialize(
            labels.groupBy("message_id").agg(F.max("label").alias("label"))
        )
        previous = label_table.before(batch_id, latest).withColumnRenamed(
            "label", "held"
        )
        changed = materialize(
            latest.join(previous, "message_id", "left").filter(
                "held IS NULL OR label > held"
            )
        )
        label_table.upsert(changed.drop("held"), batch_id)
        signed_labels = changed.selectExpr(
            "stack(2, 1, label, -1, held) AS (times, one)"
        ).dropna()
        deltas = signed_labels.select("times", "one.*")
        new_counts = naive_bayes.add_rows(
            self._counts_after(batch_id - 1), deltas, F.col("times")
        )
        batch_output(self.output, batch_id).write(new_counts)

    def writer(self) -> DataStreamWriter:
        features = collect_bounded(self.initial.select("feature_name"), "features")
        labels = build_label_features(
            self.updates, self.tokenizer, [name for (name,) in features]
        )
        return checkpointed_writer(labels, self.output).foreachBatch(self._apply)

    def read(self) -> DataFrame:
        return naive_bayes.class_features(
            self._counts_after(last_committed_batch(self.output))
        )
