"""Stratified splits and folds of exact sizes.

Neither requires a sort: the boundary keys of each class are found by counting, and each row is
assigned by comparing its key with those boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsift.operators.ordering import KeyRange, key_ranges, find_kth_keys

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

Ranges = Mapping[int, KeyRange]


def random_draw(seed: int, key_cols: Sequence[str] = ("message_id",)) -> Column:
    """Return the seeded hash that ``stratified_subset`` uses to order rows within a class."""
    return F.xxhash64(F.lit(seed).cast("bigint"), *key_cols)


def _assign_block(
    df: DataFrame, key: Column, get_block_sizes, ranges: Ranges | None
) -> Column:
    """Return each row's block index, splitting each class into contiguous blocks in key order.

    ``get_block_sizes`` maps the ham and spam row counts to the sizes of all but their last blocks.
    Pass precomputed per-class key ``ranges`` to avoid a scan.
    """
    keyed_df = df.select(F.col("is_spam").alias("group"), key.alias("key"))
    ranges = key_ranges(keyed_df) if ranges is None else ranges
    sizes = get_block_sizes(
        *(ranges[label].rows if label in ranges else 0 for label in (0, 1))
    )
    end_ranks = {
        label: list(accumulate(sizes[label])) for label in (0, 1) if label in ranges
    }
    boundary_keys = find_kth_keys(keyed_df, ranges, end_ranks)
    block = F.lit(0)
    for label, ranks in end_ranks.items():
        for rank in ranks:
            is_past_boundary = key > boundary_keys[label, rank] if rank else F.lit(True)
            block += ((F.col("is_spam") == label) & is_past_boundary).cast("int")
    return block


def stratified_subset(
    df: DataFrame,
    fractions: Mapping[str, float],
    seed: int,
    key_cols: Sequence[str] = ("message_id",),
    ranges: Ranges | None = None,
) -> Column:
    """Return each row's subset name, assigned by a seeded hash of its unique ``key_cols``.

    Each fraction applies to the rows remaining after earlier subsets, is rounded up, and preserves
    the class proportions of those rows. The remainder is assigned to ``train``.
    """

    def get_subset_sizes(
        ham_count: int, spam_count: int
    ) -> tuple[list[int], list[int]]:
        ham_sizes, spam_sizes = [], []
        for fraction in fractions.values():
            size = math.ceil(Fraction(str(fraction)) * (ham_count + spam_count))
            spam_size = math.floor(
                Fraction(size * spam_count, ham_count + spam_count or 1)
                + Fraction(1, 2)
            )
            ham_sizes.append(size - spam_size)
            spam_sizes.append(spam_size)
            ham_count = ham_count - ham_sizes[-1]
            spam_count = spam_count - spam_size
        return ham_sizes, spam_sizes

    return F.lit([*fractions, TRAIN])[
        _assign_block(df, random_draw(seed, key_cols), get_subset_sizes, ranges)
    ]


def stratified_fold(
    df: DataFrame, num_folds: int, ranges: Ranges | None = None
) -> Column:
    """Return each row's fold index, splitting each class into near-equal blocks in id order."""

    def get_fold_sizes(*class_counts: int) -> list[list[int]]:
        return [
            [
                count // num_folds + (fold < count % num_folds)
                for fold in range(num_folds - 1)
            ]
            for count in class_counts
        ]

    return _assign_block(df, F.col("message_id"), get_fold_sizes, ranges)
