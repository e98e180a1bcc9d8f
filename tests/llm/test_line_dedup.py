from __future__ import annotations

from hamsift.llm.line_dedup import drop_common_lines
from tests.llm.corpus import EDGE_CASE_TEXTS, to_multiset, documents


def test_keeps_common_lines_only_in_last_document(spark):
    rows = [
        (1, "Common line\nshort\nown line one", "short\nown line one", [0]),
        (2, "short\n \tCOMMON LINE\r\n\ncommon line", "short\n", [1, 3]),
        (3, "common line", "", [0]),
        (
            9,
            "common line\nshort\ncommon line\n",
            "common line\nshort\ncommon line\n",
            [],
        ),
        (None, "common line\nin two documents", "common line\nin two documents", []),
        (
            4,
            "in two documents\nin two documents",
            "in two documents\nin two documents",
            [],
        ),
        *[(5, "in two documents\ncommon line", "in two documents", [1])] * 2,
        (6, "common  line\n common line", "common  line\n common line", []),
    ]
    result = drop_common_lines(
        documents(spark, [row[:2] for row in rows]), 3, 6
    ).collect()
    assert to_multiset((*row[:3], tuple(row.dropped)) for row in result) == to_multiset(
        (doc_id, cleaned, text.count("\n") + 1, tuple(dropped))
        for doc_id, text, cleaned, dropped in rows
    )


def test_length_counts_code_points_and_only_ascii_case_is_ignored(spark):
    rows = [(1, "😀😀😀\nÉcole\n😀😀😀😀"), (2, "😀😀😀\nécole\n😀😀😀😀")]
    result_df = drop_common_lines(documents(spark, rows), 2, 4)
    assert to_multiset(result_df.select("doc_id", "text")) == to_multiset(
        [(1, "😀😀😀\nÉcole"), rows[1]]
    )


def test_handles_edge_case_and_long_texts(spark):
    unique_lines = [f"line {i}" for i in range(60_000)]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, "\nshared\n".join(unique_lines)),
        (51, "shared"),
    ]
    result = {
        row.doc_id: row
        for row in drop_common_lines(documents(spark, rows), 2, 3).collect()
    }
    assert result[50].text == "\n".join(unique_lines)
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        assert result[doc_id][1:] == (text or "", (text or "").count("\n") + 1, [])
