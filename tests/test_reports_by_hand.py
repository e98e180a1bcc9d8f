"""Check reports on small inputs against hand-computed values, including ties, NaN and an empty class."""

from __future__ import annotations

from math import exp, inf, log, nan

import pytest

from hamsift.plans import profiling
from tests.helpers import at_hour, to_sorted_tuples, write_tables

# Messages 0 to 3 are spam and 4 to 7 are ham. Message n has n words, except 6, whose text is null.
HOLDOUT = [(i, None if i == 6 else "w " * i, "sms", int(i < 4)) for i in range(8)]


def write_prediction_tables(tmp_path, **predictions_by_model: str) -> str:
    """Write the holdout and model output tables, logging each prediction twice ("." means none)."""
    outputs = [
        (message_id, model_name, int(prediction), None, None, None, at_hour(0))
        for model_name, predictions in predictions_by_model.items()
        for message_id, prediction in enumerate(predictions)
        if prediction != "."
    ]
    return write_tables(tmp_path, holdout_messages=HOLDOUT, model_outputs=outputs * 2)


def assert_rows(actual_df, expected: list[tuple]) -> None:
    assert to_sorted_tuples(actual_df) == [
        pytest.approx(row, nan_ok=True) for row in expected
    ]


def scored(tmp_path, *outputs: tuple) -> str:
    """Write the holdout and model output tables, logging each output twice."""
    timestamped_outputs = [(*output, at_hour(0)) for output in outputs]
    return write_tables(
        tmp_path, holdout_messages=HOLDOUT, model_outputs=timestamped_outputs * 2
    )


def test_size_histogram(spark, tmp_path):
    # Eight sizes with quartiles 1.75 and 5.25 get ceil(max(4, 20 * 2 / 7)) = 6 bins.
    sizes_by_group = {
        ("sms", 0): [0, 1, 2, 3, 4, 5, 6, 20],
        ("sms", 1): [2, 2],
        (None, 1): [1, 1, 1, 1, 9],
    }
    rows = [
        ("w " * size, *group)
        for group, sizes in sizes_by_group.items()
        for size in sizes
    ]
    input_dir = write_tables(
        tmp_path, messages=[(i, *row) for i, row in enumerate(rows)]
    )
    assert_rows(
        profiling.size_histogram(spark, input_dir),
        [
            ("sms", 0, 0, 0, 10 / 3, 4),
            ("sms", 0, 1, 10 / 3, 20 / 3, 3),
            ("sms", 0, 5, 50 / 3, 20, 1),
            ("sms", 1, 0, 1.5, 2.5, 2),
            (None, 1, 0, 1, 3, 4),
            (None, 1, 3, 7, 9, 1),
        ],
    )
