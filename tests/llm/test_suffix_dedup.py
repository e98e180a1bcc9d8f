from __future__ import annotations

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from hamsift.llm.phrases import PhraseParser
from hamsift.llm.shared_passages import find_docs_with_shared_passages
from hamsift.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    random_text,
    reference_substring_dedup,
    words,
)


def run_suffix_dedup(spark, rows: list[tuple], min_length: int) -> list[tuple]:
    result = remove_duplicate_substrings(documents(spark, rows), min_length).collect()
    for row in result:
        assert row.n_bytes == len(row.kept) + sum(
            span.end - span.start for span in row.spans
        )
    return [
        (row.doc_id, tuple(map(tuple, row.spans)), bytes(row.kept)) for row in result
    ]


def test_substring_dedup_is_byte_exact_near_length_threshold(spark):
    rng = random.Random(5)
    texts = list(EDGE_CASE_TEXTS)

    def pad_with_random_text(passage: str) -> str:
        return (
            random_text(rng, rng.randrange(30))
            + passage
            + random_text(rng, rng.randrange(30))
        )

    for size in (*range(394, 406), 300, 450, 799, 800, 801, 2000):
        passage = random_text(rng, 500)[:size]
        texts += [pad_with_random_text(passage), pad_with_random_text(passage)]
    common_passage = random_text(rng, 90)
    base_text = random_text(rng, 400)
    long_text = random_text(rng, 60_000)
    texts += [pad_with_random_text(common_passage) for _ in range(300)]
    texts += [
        base_text[:900],
        base_text[500:1400],
        base_text[1001:1900],
        base_text[100:500] + base_text[600:1000],
    ]
    texts += [
        pad_with_random_text("é😀" * 90),
        "x" * 400,
        "y" * 401,
        "ab" * 3000,
        random_text(rng, 100) * 2,
    ]
    texts += [long_text, pad_with_random_text(long_text[200_000:200_450])]
    rows = list(enumerate(texts))
    expected = reference_substring_dedup(rows, 400)
    actual = run_suffix_dedup(spark, [*rows, rows[-2], (None, common_passage)], 400)
    assert to_multiset(actual) == to_multiset(
        [*expected, expected[-2], (None, (), common_passage.encode())]
    )


@pytest.mark.parametrize(("length", "letters"), [(2, 90), (13, 4), (37, 2)])
def test_matches_brute_force_reference_on_random_texts(spark, length, letters):
    rng = random.Random(length)
    fragments = [
        "".join(chr(33 + rng.randrange(letters)) for _ in range(9)) for _ in range(7)
    ]
    fragments += [chr(33 + i) for i in range(letters)]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(30))))
        for doc_id in range(150)
    ]
    expected = reference_substring_dedup(rows, length)
    assert any(spans and retained for _, spans, retained in expected)
    assert to_multiset(run_suffix_dedup(spark, rows, length)) == to_multiset(expected)


@given(st.text("ab", min_size=60, max_size=200), st.integers(2, 60))
def test_equal_windows_have_equal_cores(text, length):
    parser = PhraseParser(length)
    data = text.encode()
    cores_by_window = {}
    covered_offsets = []
    for start, n_windows, core_offset, core_length, phrases in zip(
        *parser.runs(data)[0]
    ):
        assert core_length >= parser.shortest_core > 0
        for offset in range(start, start + n_windows):
            signature = start + core_offset - offset, core_length, phrases
            assert (
                cores_by_window.setdefault(data[offset : offset + length], signature)
                == signature
            )
            covered_offsets.append(offset)
    assert covered_offsets == list(range(len(data) - length + 1))


@pytest.mark.parametrize("possibly", [36, 51])
def test_reports_shared_passages_over_fifty_words_and_ignores_short_ones(
    spark, possibly
):
    rng = random.Random(7)
    sizes = [*range(30, 56), *[51] * 30]
    passages = [words(rng, size) for size in sizes]
    filler = random_text(rng, 100)
    rows = [
        (
            2 * i + variant,
            separator.join(
                [*words(rng, 5 * variant), f"<{variant}", *passage, f"{variant}>"]
            ),
        )
        for i, passage in enumerate(passages)
        for variant, separator in enumerate([" ", "\t\n"])
    ]
    rows[-1] = rows[-1][0], f"{filler} " * 5000 + rows[-1][1]
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, -20),
        *[(-1, random_text(rng, 80))] * 2,
        (None, rows[0][1]),
    ]
    actual = to_multiset(
        find_docs_with_shared_passages(
            documents(spark, rows + edge_case_rows), 51, possibly
        )
    )
    required, allowed = (
        to_multiset((doc_id,) for doc_id, _ in rows if sizes[doc_id // 2] >= n)
        for n in (51, possibly)
    )
    assert required <= actual <= allowed
