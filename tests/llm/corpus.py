"""Small test corpora and pure Python reference implementations of the operators."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsift.sizing import small_table

Rows = Sequence[tuple[int | None, str | None]]

# Column names the operators use internally, added to test inputs to catch name collisions.
CLASHING_COLUMNS = """
    _salt band content digest dropped end group key kind lines n_rows position rank row score spans
    start token_ids votes
""".split()

EDGE_CASE_TEXTS = [None, "", " ", " \t\r\n\x0b\x0c", "\n", "a", "\0", "İß 😀 é ΟΔΟΣ"]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(None).cast("string") for name in CLASHING_COLUMNS}
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_clashing_columns(small_table(spark, rows, "doc_id long, text string"))


def words(rng: random.Random, count: int) -> list[str]:
    letters = "abcdefghiklmnoprstu"
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(count)]


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(words(rng, n_words))


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def reference_exact_dedup(rows: Rows) -> list[tuple]:
    """Return (doc_id, keep_id, group_size, kept) for each document."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[ \t-\r]", "", text or "")].append((-len(text or ""), doc_id))
    return [
        (doc_id, keep_id, len(group), doc_id == keep_id)
        for group in groups.values()
        for keep_id in [min(group)[1]]
        for _, doc_id in group
    ]


def reference_similarity_components(
    rows: Rows, shingle_size: int, threshold: str
) -> list[tuple]:
    """Return (doc_id, n_shingles, component_id, n_links) using all-pairs Jaccard similarity."""
    shingles, min_similarity = [], Fraction(threshold)
    for _, text in rows:
        tokens = re.findall(
            r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        )
        starts = range(max(len(tokens) - shingle_size + 1, 1) if tokens else 0)
        shingles.append({" ".join(tokens[i : i + shingle_size]) for i in starts})
    labels, n_links = [doc_id for doc_id, _ in rows], Counter()
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= min_similarity * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            n_links.update((a, b))
            low, high = sorted((labels[a], labels[b]))
            if low != high:
                labels = [low if label == high else label for label in labels]
    return [
        (row[0], len(shingles[i]), labels[i], n_links[i]) for i, row in enumerate(rows)
    ]


def reference_substring_dedup(rows: Rows, length: int) -> list[tuple]:
    """Return (doc_id, removed spans, remaining bytes) by counting all sliding byte windows."""
    texts = [(text or "").encode() for _, text in rows]
    windows = [[t[i : i + length] for i in range(len(t) - length + 1)] for t in texts]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    result = []
    for (doc_id, _), text, doc_windows in zip(rows, texts, windows):
        mask = bytearray(len(text))
        for i, window in enumerate(doc_windows):
            if counts[window] > 1:
                mask[i : i + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", mask))
        result.append(
            (
                doc_id,
                spans,
                bytes(byte for byte, masked in zip(text, mask) if not masked),
            )
        )
    return result
