from __future__ import annotations

import hashlib
from collections import Counter
from math import floor, inf, nan

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hamsift.llm import queries, vector_codes
from hamsift.llm.vector_codes import (
    Codebooks,
    compress_vectors,
    encode_vectors,
    nearest,
    update_assignments,
)
from hamsift.sizing import small_table
from tests.helpers import stored
from tests.llm.corpus import CLASHING_COLUMNS, to_multiset, with_clashing_columns


def make_vectors_df(spark, rows):
    return with_clashing_columns(
        small_table(spark, rows, "vec_id long, embedding array<double>")
    )


def full_scan(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distances = ((parts[:, None] - entries) ** 2).sum(2)
    return distances.argmin(1), distances.min(1)


def reference_lloyd(
    vectors: list[list[float]], entries: int = 256, rounds: int = 4
) -> tuple:
    """Run Lloyd's algorithm on vectors sorted by ID and return the codes, errors and codebooks."""
    quantized = np.array([[floor(1024 * x) for x in vector] for vector in vectors])
    codes, errors, codebooks = [], 0, []
    for parts in np.split(quantized, 4, axis=1):
        codebook = parts[:entries].copy()
        for _ in range(rounds):
            assignments, _ = full_scan(parts, codebook)
            for code in set(assignments):
                codebook[code] = (
                    parts[assignments == code].sum(0) // (assignments == code).sum()
                )
        assignments, distances = full_scan(parts, codebook)
        codes, errors, codebooks = (
            [*codes, assignments],
            errors + distances,
            [*codebooks, codebook],
        )
    return (
        [bytes(code) for code in np.array(codes).T.tolist()],
        errors.tolist(),
        np.array(codebooks),
    )


@given(st.integers(0, 10_000), st.floats(0, 1))
def test_update_assignments_matches_full_scan_including_ties(seed, moved_fraction):
    rng = np.random.default_rng(seed)
    parts = rng.integers(-2, 3, (60, 2))
    entries = rng.integers(-2, 3, (12, 2))
    assignments, distances = nearest(parts, entries)
    moved = rng.random(12) < moved_fraction
    entries[moved] = rng.integers(-2, 3, (moved.sum(), 2))
    update_assignments(parts, entries, moved, assignments, distances)
    assert np.array_equal([assignments, distances], full_scan(parts, entries))


def test_subvectors_with_unchanged_centroid_scan_only_moved_centroids(monkeypatch):
    parts = entries = 10 * np.arange(100)[:, None]
    assignments, distances = nearest(parts, entries)
    scan_sizes = []
    monkeypatch.setattr(
        vector_codes,
        "nearest",
        lambda a, b: scan_sizes.append((len(a), len(b))) or nearest(a, b),
    )
    moved = np.arange(100) < 3
    update_assignments(parts, entries + moved[:, None], moved, assignments, distances)
    assert scan_sizes == [(3, 100), (97, 3)]


def test_query_matches_reference_lloyd_on_full_table_with_edge_cases(
    spark, data_dir, tmp_path
):
    rows = stored(data_dir, "embeddings")
    first = rows[0]["embedding"]
    edge_cases = [
        None,
        *([value, *first[1:]] for value in (None, nan, inf, -inf)),
        *[first] * 300,
    ]
    rows += [
        {"vec_id": i, "embedding": vector, "label": None}
        for i, vector in enumerate(edge_cases, 10**9)
    ]
    rows[1:3] = [rows[1] | {"embedding": None}, rows[2] | {"embedding": first}]
    extra_columns = dict.fromkeys(
        [*CLASHING_COLUMNS, "code", "error", "sums", "components"], "x"
    )
    table = pa.Table.from_pylist([row | extra_columns for row in reversed(rows)])
    pq.write_table(table, tmp_path / "embeddings.parquet")

    valid_rows = [
        row for row in rows if np.isfinite(np.array(row["embedding"], float)).all()
    ]
    valid_rows.sort(key=lambda row: row["vec_id"])
    codes, errors, codebooks = reference_lloyd([row["embedding"] for row in valid_rows])
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    error_by_label = Counter()
    for row, error in zip(valid_rows, errors):
        error_by_label[row["label"]] += error
    assert to_multiset(queries.vector_codes(spark, str(tmp_path))) == to_multiset(
        (row["vec_id"], code.hex(), error, error_by_label[row["label"]], digest)
        for row, code, error in zip(valid_rows, codes, errors)
    )


@pytest.mark.parametrize(
    ("spread", "rounds"), [(0.002, 4), (1, 0), (1, 30), (40_000, 2)]
)
def test_codes_are_exact_regardless_of_partitioning_and_scale(spark, spread, rounds):
    vectors = np.random.default_rng(3).normal(0, spread, (60, 8)).tolist()
    df = make_vectors_df(spark, enumerate(vectors)).repartition(3)
    actual_df, codebooks = compress_vectors(df, entries=16, rounds=rounds)
    codes, errors, expected_codebooks = reference_lloyd(vectors, 16, rounds)
    assert to_multiset(actual_df) == to_multiset(zip(range(60), codes, errors))
    assert np.array_equal(codebooks.entries, expected_codebooks)


def test_handles_small_input_with_duplicates_and_wrong_dimensions(spark):
    low = [-0.5, 0.25, 0.0, 1.0]
    high = [3.0, 2.0, 1.0, 0.0]
    rows = [(None, low), (7, high), (7, high), (1, []), (2, [1.0] * 3), (3, [1.0] * 8)]
    codes_df, codebooks = compress_vectors(make_vectors_df(spark, rows))
    expected = [(None, b"\2\2\2\2", 0), *[(7, b"\0\0\0\0", 0)] * 2]
    assert to_multiset(codes_df) == to_multiset(
        [*expected, *((i, None, None) for i in (1, 2, 3))]
    )
    decoded = dict(
        codes_df.select("vec_id", codebooks.decoded(F.col("code"))).collect()
    )
    assert decoded[None] == pytest.approx(low, abs=1 / 2048) and decoded[1] is None
    assert to_multiset(
        compress_vectors(make_vectors_df(spark, rows[3:5])).codes.select("code")
    ) == {(None,): 2}


def test_rejects_components_that_overflow_64_bit_distances(spark):
    with pytest.raises(ValueError, match="64 bits"):
        compress_vectors(make_vectors_df(spark, [(1, [1e300] * 4)]))


def test_saved_codebooks_match_full_scan_on_seen_and_unseen_vectors(spark, work):
    vectors = np.random.default_rng(5).normal(0, 0.004, (90, 8))
    rows = list(enumerate(vectors.tolist()))
    train_codes_df, fitted = compress_vectors(
        make_vectors_df(spark, rows[:40]), entries=8, rounds=1
    )
    fitted.save(work / "codebooks")
    codebooks = Codebooks.load(work / "codebooks")

    edge_cases = [
        (-1, None),
        (-2, [nan] * 8),
        (-3, []),
        (-4, [1.0] * 4),
        (-5, [1e300] * 8),
        rows[0],
    ]
    actual_df = encode_vectors(make_vectors_df(spark, rows + edge_cases), codebooks)
    parts = np.split(np.floor(1024 * vectors).astype(int), 4, axis=1)
    assignments, distances = zip(*map(full_scan, parts, fitted.entries))
    expected = list(
        zip(
            range(90),
            map(bytes, np.array(assignments).T.tolist()),
            sum(distances).tolist(),
        )
    )
    assert to_multiset(actual_df) == to_multiset(
        [*expected, expected[0], *((i, None, None) for i in (-3, -4, -5))]
    )
    assert to_multiset(train_codes_df) == to_multiset(expected[:40])
    assert encode_vectors(make_vectors_df(spark, []), codebooks).isEmpty()


def test_codebooks_from_empty_table_can_be_saved_and_yield_null_codes(spark, work):
    compress_vectors(make_vectors_df(spark, [])).codebooks.save(work)
    actual_df = encode_vectors(
        make_vectors_df(spark, [(1, [1.0] * 4), (2, [])]), Codebooks.load(work)
    )
    assert to_multiset(actual_df) == to_multiset([(1, None, None), (2, None, None)])
