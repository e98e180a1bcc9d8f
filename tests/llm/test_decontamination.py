from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hamsift.llm import decontamination, queries
from hamsift.llm.batches import fold_text
from hamsift.llm.decontamination import (
    LeakRule,
    PassageIndex,
    find_leaks,
    unchecked_items,
    remove_contaminated_docs,
)
from hamsift.sizing import pickled_size, small_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    random_text,
    with_clashing_columns,
)


def fewest_edits(passage: np.ndarray, text: np.ndarray) -> int:
    """Return the minimum edit distance to any substring of the text, using the full DP matrix."""
    row = [0] * (len(text) + 1)
    for i, passage_char in enumerate(passage.tolist(), 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text.tolist()):
            row.append(
                min(
                    prev_row[j] + (text_char != passage_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def split_passages(item: str, length: int, stride: int) -> list[np.ndarray]:
    codes = fold_text(item.strip())[0]
    starts = range(0, len(codes) - length, stride)
    return [*(codes[start : start + length] for start in starts), codes[-length:]]


def corrupt_text(rng: random.Random, text: str, edits: int) -> str:
    """Apply random character deletions, substitutions and insertions as synthetic errors."""
    for _ in range(edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "z", "z" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize(
    "rule", [LeakRule(), LeakRule(24, 0.2, 3, 9), LeakRule(20, 0, 20, 20)]
)
def test_prefilter_and_banded_edit_distance_find_all_matches(monkeypatch, rule):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 50)
    monkeypatch.setattr(decontamination, "_STRETCH_PASSAGES", 5)
    rng = random.Random(rule.gram)
    items = [random_text(rng, size) for size in (3, 7, 12, 18)] + ["ab " * 25]
    texts = [
        random_text(rng, rng.randrange(3))
        + corrupt_text(rng, item, edits)
        + random_text(rng, rng.randrange(3))
        for item in items
        for edits in range(min(13, len(item) // 2))
    ]
    texts += [items[2][:35], items[2][35:], ""]
    passages = [
        (item_id, codes)
        for item_id, item in enumerate(items)
        for codes in split_passages(item, rule.passage, rule.stride)
        if len(codes) >= rule.gram
    ]
    expected = {}
    for row, text in enumerate(texts):
        for item_id, codes in passages:
            if (edits := fewest_edits(codes, fold_text(text)[0])) <= rule.budget(
                len(codes)
            ):
                expected[row, item_id] = min(edits, expected.get((row, item_id), edits))
    chunks = [
        (item_id, codes)
        for item_id, item in enumerate(items)
        for codes in rule.stretches(item)
    ]
    actual = {leak[:2]: leak[2] for leak in PassageIndex(chunks, rule).leaks(texts)}
    assert actual == expected and 10 < len(actual) < len(texts)


def test_finds_leaks_with_offsets_in_every_block(spark, monkeypatch, caplog):
    monkeypatch.setattr(decontamination, "BLOCK_CHARACTERS", 300)
    monkeypatch.setattr(decontamination, "_STRETCH_PASSAGES", 4)
    rng = random.Random(1)
    first = random_text(rng, 50)
    second = random_text(rng, 50)
    long_text = random_text(rng, 500_000)
    items = [
        (1, first),
        (1, first),
        (None, second),
        (3, None),
        (4, ""),
        (5, "too short"),
    ]
    benchmark_df = with_clashing_columns(
        small_table(spark, items, "item_id long, text string")
    )
    reformatted = first.upper().replace(" ", ",\n ")
    rows = [
        *[(100, f"😀 ... {first}. Next")] * 2,
        (101, reformatted),
        (102, f"{long_text} {second}"),
        (None, second),
        (103, first[:60] + " too short to count"),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    docs_df = documents(spark, rows)
    assert to_multiset(find_leaks(docs_df, benchmark_df)) == to_multiset(
        [
            (100, 1, 0, 6, 6 + len(first)),
            (101, 1, 0, 0, len(reformatted)),
            (102, None, 0, len(long_text) + 1, len(long_text) + 1 + len(second)),
            (None, None, 0, 0, len(second)),
        ]
    )
    assert to_multiset(unchecked_items(benchmark_df)) == to_multiset(
        [(3, ""), (4, ""), (5, "too short")]
    )
    assert "3 benchmark items are too short" in caplog.text
    assert remove_contaminated_docs(docs_df, benchmark_df.limit(0)).count() == len(rows)


def test_detects_partial_leak_of_long_item():
    item = random_text(random.Random(2), 80)
    rule = LeakRule()
    index = PassageIndex([(1, codes) for codes in rule.stretches(item)], rule)
    texts = [item[start : start + 100] for start in range(0, 300, 7)]
    assert len(list(index.leaks(texts))) == len(texts)


def test_detects_every_verbatim_passage_length_excerpt():
    item = random_text(random.Random(2), 120).replace(" ", "")
    rule = LeakRule()
    index = PassageIndex([(1, codes) for codes in rule.stretches(item)], rule)
    texts = [
        f"0123456789{item[start : start + 80]}0123456789"
        for start in range(len(item) - 79)
    ]
    assert len(list(index.leaks(texts))) == len(texts)


def test_job_matches_reference_edit_distance_and_finds_short_items(spark, tmp_path):
    rng = random.Random(6)
    items = ["Who wrote Moby Dick in 1851", random_text(rng, 9), random_text(rng, 19)]
    texts = [
        f"Q: {corrupt_text(rng, item, edits)}? A"
        for item in items
        for edits in range(0, 14, 2)
    ]
    for name, key, values in (
        ("benchmark", "item_id", items),
        ("documents", "doc_id", texts),
    ):
        pq.write_table(
            pa.table({key: range(len(values)), "text": values}),
            tmp_path / f"{name}.parquet",
        )
    actual = sorted(queries.benchmark_decontamination(spark, str(tmp_path)).collect())
    for row, text in zip(actual, texts, strict=True):
        matches = [
            (edits, item_id)
            for item_id, item in enumerate(items)
            for codes in split_passages(item, 80, 13)
            if (edits := fewest_edits(codes, fold_text(text)[0]))
            <= 0.08 * len(codes) * (item_id > 0)
        ]
        assert (row.contaminated, row.item_ids) == (
            bool(matches),
            sorted({item_id for _, item_id in matches}),
        )
        assert row.fewest_edits == min(matches, default=[None])[0]
    assert [row.contaminated for row in actual[:2]] == [True, False]


def test_full_block_index_is_compact_and_matches_end_of_block():
    item = random_text(random.Random(3), 340_000)[: decontamination.BLOCK_CHARACTERS]
    rule = LeakRule()
    index = PassageIndex([(1, codes) for codes in rule.stretches(item)], rule)
    assert len(item) == decontamination.BLOCK_CHARACTERS and pickled_size(index) < 60e6
    assert [leak[:3] for leak in index.leaks([item[::-1][:5000], item[-90:]])] == [
        (1, 1, 0)
    ]
