"""Tests for training and evaluating from CSV files."""

from __future__ import annotations

from hamsift import Settings
from hamsift.plans.csv_training import train_from_csv
from tests.helpers import stored, to_sorted_tuples

SETTINGS = Settings(trials=3)


def test_trains_from_user_csv_and_quarantines_bad_records(
    spark, odd_dir, tmp_path, work
):
    header = "message,kind,is_spam\n"
    # The messages and invalid records are synthetic test data.
    valid_lines = [
        f"{('lunch today', 'win prize')[i % 2]} {i},sms,{i % 2}\n" for i in range(60)
    ]
    invalid_lines = [",sms,1\n", "hello,sms,7\n", "hello,sms,maybe\n"]
    (tmp_path / "train.csv").write_text(
        "".join([header, *valid_lines, *valid_lines[:5], *invalid_lines])
    )
    (tmp_path / "test.csv").write_text(
        header + '"a prize,\nwin it",sms,1\n' * 2 + "lunch,,0\n"
    )
    paths = str(tmp_path / "train.csv"), str(tmp_path / "test.csv")
    df = train_from_csv(
        spark, odd_dir, work.folder.path, SETTINGS, *paths, name="naive_bayes"
    )
    assert to_sorted_tuples(
        df.select("message", "kind", "copies", "predicted", "train_rows")
    ) == [
        ("a prize,\nwin it", "sms", 2, 1, 60),
        ("lunch", None, 1, 0, 60),
    ]
    reasons_df = (work / "from_csv" / "quarantine" / "messages").read().select("reason")
    assert to_sorted_tuples(reasons_df) == [
        ("bad_label",),
        ("misfit",),
        ("null_message",),
    ]
