"""Tests for the scheduling order of concurrent classifier training."""

from __future__ import annotations

import threading

from hamsift.models.ensembles import MEMBERS
from hamsift.models.trainer import CLASSIFIERS, ENSEMBLES, Trainer
from hamsift.models.training_set import TrainingSet
from hamsift.sizing import small_table
from hamsift.sources.tables import MESSAGE_SCHEMA


def test_ensembles_wait_for_base_models_but_not_boosting_models(spark, tokenizer, work):
    finished, stacking_done = [], threading.Event()

    class RecordingTrainer(Trainer):
        def classifier(self, name):
            if "boost" in name:
                assert stacking_done.wait(20)
            if name in ENSEMBLES:
                assert set(MEMBERS) <= set(finished)
            finished.append(name)
            if name == "stacking":
                stacking_done.set()
            return name

    # Synthetic test message.
    messages_df = small_table(spark, [(1, "win cash", "sms", 1)], MESSAGE_SCHEMA)
    assert RecordingTrainer(
        TrainingSet(messages_df, tokenizer), work
    ).classifiers() == list(CLASSIFIERS)
    assert sorted(finished) == sorted(CLASSIFIERS)
