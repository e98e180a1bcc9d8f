"""Level-wise training of many decision trees at once, one Spark job per level (Panda et al. 2009).

Tasks aggregate their rows into histograms by leaf, feature and bin. The histograms are shuffled by
leaf, reducers find the best split for each leaf, and only those splits are collected. Only non-zero
values are scanned, since a leaf's zero bin can be derived from its totals. This keeps training on
text features cheap; ``pyspark.ml`` stores every row densely, and supports neither random thresholds
nor a minimum node size.

Each leaf has its own random feature permutation and uses the first few features as split
candidates. If none of them gives a valid split, it falls back to the first feature that does, so
only the depth limit stops a splittable leaf.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache, partial
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from hamsift.models.branches import Branches
from hamsift.models.parts import Projection
from hamsift.models.passes import (
    FAN_IN,
    Batches,
    PassRunner,
    Sums,
    BatchView,
    joined,
    uniform,
)
from hamsift.models.row_sets import Entries, Paths, PathStep, iter_selected_entries
from hamsift.models.sparse import fast_divmod, gather
from hamsift.models.trees import MAX_BINS, TreeEnsemble
from hamsift.session import settle_worker
from hamsift.sizing import broadcast_model, pickled_size

_BATCH_ROWS = 10_000
_LEAVES_AT_ONCE, _MASK_CELLS = 1 << 13, 1 << 22
_HELD_CELLS = 1 << 23
# Branch traversal has a per-batch setup cost, so batches that may use it are merged to this size.
_SPARSE_BATCH_BYTES = 4 << 20
# Limits for using branch traversal: values moved per row and tree, and number of features.
_MOST_FOLLOWED_VALUES = 40
_MOST_FOLLOWED_FEATURES = 1 << 12
# Number of values per branch traversal chunk, counted once per tree.
_FOLLOWED_AT_ONCE = 1 << 21
# Histogram cell budget for the shard of leaves that one reducer processes.
_SHARD_CELLS = 1 << 23
# Broadcast size budget, which limits how many ensembles share one job.
_JOB_BYTES = 64 << 20
# Leaves this small often contain none of the sampled features, so aggregate all features up front.
_SMALL_LEAF_THRESHOLD = 12
_PERMUTATION_CELLS = 1 << 18
# Arrays are serialized as raw buffers, which the JVM copies without decoding their elements. The
# last byte of each buffer is its dtype character code.
_HISTOGRAM_SCHEMA = (
    "grove bigint, shard bigint, cells binary, first binary, second binary"
)
_SPLITS_SCHEMA = (
    "grove bigint, leaf bigint, feature bigint, bin bigint, "
    "gain double, first double, second double"
)


class TreeStrategy:
    """Hyperparameters and split rules for growing the trees of an ensemble."""

    trees: int
    depth: int
    # Minimum leaf size, either shared by all trees or given per tree.
    least_leaf: float | Sequence[float]
    # A split must reduce the impurity by more than this fraction of its leaf's weight.
    least_gain: float
    seed: int
    first_tree: int
    # Whether all trees aggregate the same sums over all features, so equal paths share a histogram.
    counts_alike = False

    def drawn(self, width: int) -> int:
        """Return the number of candidate features to sample for each split."""
        raise NotImplementedError

    def sums(
        self, view: BatchView, tree: np.ndarray, row: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's contribution to the two sums of its leaf in the given tree."""
        raise NotImplementedError

    def moments(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Derive the weighted target, weight and size from the sums."""
        raise NotImplementedError

    def may_split(self, sums: np.ndarray) -> np.ndarray:
        raise NotImplementedError

    def cuts(self, leaf_seed: np.ndarray, feature: np.ndarray) -> np.ndarray | None:
        """Return split points as fractions of a feature's range, or None to try every threshold."""
        return None


class Histogram(NamedTuple):
    """A strategy's two sums, sorted by cell ID. A cell ID encodes an open leaf, feature and bin."""

    cells: np.ndarray
    first: np.ndarray
    second: np.ndarray


@lru_cache(maxsize=8)
def _make_feature_permutations(width: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return random feature permutations and the rank of every feature in each."""
    identity = np.tile(
        np.arange(width, dtype=np.int32), (max(_PERMUTATION_CELLS // width, 4), 1)
    )
    permutations = np.random.default_rng(seed).permuted(identity, axis=1)
    return permutations, permutations.argsort(axis=1).astype(np.int32)


class _Level(NamedTuple):
    """The state that tasks need to split the open ``leaves``, which are grouped by tree.

    ``lots`` holds a seed per leaf that selects a feature permutation and a start offset in it.
    ``thorough`` leaves aggregate all features, the others only their sampled ones. Leaves with
    identical histograms are deduplicated: only the first is aggregated, and ``alike`` maps each leaf
    to it. ``moves`` is the average number of times a tree's splits have moved a row so far.
    """

    recipe: TreeStrategy
    width: int
    paths: Paths
    leaves: np.ndarray
    trees: np.ndarray
    totals: np.ndarray
    depths: np.ndarray
    thorough: np.ndarray
    lots: np.ndarray
    shards: np.ndarray
    alike: np.ndarray
    moves: float

    def counted(self, leaf_indices: np.ndarray) -> np.ndarray:
        """Return a mask of the features to aggregate for the given open leaves."""
        permutations = _make_feature_permutations(self.width, self.recipe.seed)[0]
        offset, perm_idx = fast_divmod(self.lots[leaf_indices, None], len(permutations))
        _, positions = fast_divmod(
            offset + np.arange(self.recipe.drawn(self.width)), self.width
        )
        sampled_features = gather(permutations, perm_idx * self.width + positions)
        mask = self.thorough[leaf_indices, None].repeat(self.width, axis=1)
        np.put_along_axis(mask, sampled_features, True, axis=1)
        return mask

    def places(self, leaf: np.ndarray, feature: np.ndarray) -> np.ndarray:
        ranks = _make_feature_permutations(self.width, self.recipe.seed)[1]
        offset, perm_idx = fast_divmod(self.lots[leaf], len(ranks))
        return fast_divmod(
            gather(ranks, perm_idx * self.width + feature) - offset, self.width
        )[1]


def _find_run_starts(keys: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(keys), bool)
    is_start[1:] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_start)


def _min_per_run(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    starts = _find_run_starts(keys)
    return np.repeat(
        np.minimum.reduceat(values, starts), np.diff(starts, append=len(keys))
    )


def _filter_arrays(mask: np.ndarray, *arrays: np.ndarray) -> Sequence[np.ndarray]:
    positions = np.flatnonzero(mask)
    return (
        arrays
        if len(positions) == len(mask)
        else [array[positions] for array in arrays]
    )


def _count_by_cell(
    cells: np.ndarray, first: np.ndarray, second: np.ndarray
) -> Histogram:
    """Sum one-byte counts by cell, packing them into the cell ID to sort and one int64 to add."""
    packed = cells << 16 | (first.astype(np.uint16) << 8 | second)
    packed.sort()
    cells = packed >> 16
    cum_sums = np.zeros(len(packed) + 1, np.int64)
    np.cumsum((packed & 0xFF00) << 24 | packed & 0xFF, out=cum_sums[1:])
    starts = _find_run_starts(cells)
    totals = np.diff(cum_sums[starts], append=cum_sums[-1]).view(np.uint64)
    return Histogram(
        cells[starts], (totals >> 32).astype(float), totals.astype("u4").astype(float)
    )


def _by_cell(cells: np.ndarray, *sums: np.ndarray) -> Histogram:
    position_bits = len(cells).bit_length()
    if all(part.dtype == np.uint8 for part in sums) and position_bits <= 24:
        return _count_by_cell(cells, *sums)
    if int(cells.max(initial=0)).bit_length() + position_bits < 64:
        # Sorting values packed with their position is several times faster than argsort.
        packed = np.sort(cells << position_bits | np.arange(len(cells)))
        cells, order = packed >> position_bits, packed & ((1 << position_bits) - 1)
    else:
        order = np.argsort(cells, kind="stable")
        cells = cells[order]
    starts = _find_run_starts(cells)
    totals = (np.add.reduceat(part[order], starts, dtype=float) for part in sums)
    return Histogram(cells[starts], *totals)


def _compute_root_sums(view: BatchView, recipe: TreeStrategy) -> Sums:
    sums = recipe.sums(
        view, np.arange(recipe.trees)[:, None], np.arange(len(view))[None]
    )
    return (
        np.column_stack([np.broadcast_to(part.sum(1), recipe.trees) for part in sums]),
    )


def _merge_histograms(histograms: Sequence[Histogram]) -> Histogram:
    if len(histograms) == 1:
        return histograms[0]
    cells, *sums = map(np.concatenate, zip(*histograms))
    return (
        Histogram(cells, *sums)
        if (cells[1:] > cells[:-1]).all()
        else _by_cell(cells, *sums)
    )


def _map_entries_to_cells(
    view: BatchView, level: _Level, leaves: np.ndarray, entries: Entries
) -> Sequence[np.ndarray]:
    """Return the cell ID and two sums of each entry that contributes to the given open leaves."""
    sums = level.recipe.sums(
        view, gather(level.trees[leaves], entries.owner), entries.row
    )
    cells = (
        gather(leaves * level.width, entries.owner) + entries.feature
    ) * MAX_BINS + entries.bin
    return _filter_arrays((sums[0] != 0) | (sums[1] != 0), cells, *sums)


def _counts(
    view: BatchView,
    recipe: TreeStrategy,
    trees: np.ndarray,
    root: np.ndarray,
    row: np.ndarray,
) -> np.ndarray:
    return np.logical_or(*recipe.sums(view, gather(trees, root), row))


def _build_branch_histograms(view: BatchView, level: _Level) -> Iterator[Histogram]:
    leaves = np.arange(len(level.leaves))
    num_values = max(len(view.inputs.columns), len(view), 1)
    # The table also needs room for the internal nodes that lead to open leaves.
    chunk_size = min(max(_MASK_CELLS // (2 * level.width), 1), _LEAVES_AT_ONCE)
    starts = _find_run_starts(level.trees // max(_FOLLOWED_AT_ONCE // num_values, 1))
    for leaf_group in np.split(leaves, starts[1:]):
        for chunk in np.array_split(
            leaf_group, math.ceil(len(leaf_group) / chunk_size)
        ):
            branches = Branches.of(level.paths.only(chunk), level.counted(chunk))
            row_filter = partial(
                _counts, view, level.recipe, np.unique(level.trees[chunk])
            )
            entries = Entries(
                *map(np.concatenate, zip(*branches.entries(view.inputs, row_filter)))
            )
            yield _by_cell(*_map_entries_to_cells(view, level, chunk, entries))


def _build_row_set_histograms(view: BatchView, level: _Level) -> Iterator[Histogram]:
    chunk_size = min(max(_MASK_CELLS // level.width, 1), _LEAVES_AT_ONCE)
    distinct_leaves = np.flatnonzero(level.alike == np.arange(len(level.alike)))
    for start in range(0, len(distinct_leaves), chunk_size):
        chunk = distinct_leaves[start : start + chunk_size]
        row_sets = level.paths.only(chunk).row_sets(view.inputs)
        for entries in iter_selected_entries(
            view.inputs, row_sets, level.counted(chunk)
        ):
            yield _by_cell(*_map_entries_to_cells(view, level, chunk, entries))


def _build_histograms(view: BatchView, level: _Level) -> Iterator[Histogram]:
    """Build a batch's histograms, processing the open leaves in chunks to limit memory use."""
    lengths = view.inputs.lengths
    # Rows with more non-zero values are moved by more splits.
    has_short_rows = (
        level.moves * (lengths @ lengths) <= _MOST_FOLLOWED_VALUES * lengths.sum()
    )
    if (
        has_short_rows
        and level.recipe.drawn(level.width) < level.width < _MOST_FOLLOWED_FEATURES
    ):
        return _build_branch_histograms(view, level)
    return _build_row_set_histograms(view, level)


def _expand_to_all_leaves(
    level: _Level, cells: np.ndarray, *sums: np.ndarray
) -> Histogram:
    """Copy the histogram of each aggregated leaf to its duplicates."""
    if not level.recipe.counts_alike:
        return Histogram(cells, *sums)
    cells_per_leaf = level.width * MAX_BINS
    leaves = np.arange(len(level.alike))
    starts, ends = (
        cells.searchsorted((level.alike + step) * cells_per_leaf) for step in (0, 1)
    )
    lengths = ends - starts
    positions = np.arange(lengths.sum()) + (ends - lengths.cumsum()).repeat(lengths)
    cell_offsets = ((leaves - level.alike) * cells_per_leaf).repeat(lengths)
    return Histogram(
        cells[positions] + cell_offsets, *(part[positions] for part in sums)
    )


def _find_best_splits(
    level: _Level, cells: np.ndarray, *sums: np.ndarray
) -> dict[str, np.ndarray]:
    """Find the best split per leaf. Each cell is a candidate that sends its bin and above right."""
    recipe, (cells, *sums) = level.recipe, _expand_to_all_leaves(level, cells, *sums)
    leaf_feature_keys, bins = fast_divmod(cells, MAX_BINS)
    leaf, feature = fast_divmod(leaf_feature_keys, level.width)
    starts = _find_run_starts(leaf_feature_keys)
    lengths = np.diff(starts, append=len(cells))
    cum_sums = np.cumsum(sums, axis=1)
    right_sums = (
        np.repeat(cum_sums[:, starts + lengths - 1], lengths, axis=1) - cum_sums + sums
    ).T
    threshold = np.roll(bins, 1)
    threshold[starts] = 0

    target, weight, size = (moment[leaf] for moment in recipe.moments(level.totals))
    right_target, right_weight, right_size = recipe.moments(right_sums)
    min_leaf_size = np.broadcast_to(recipe.least_leaf, recipe.trees)[level.trees][leaf]
    is_valid = (right_size >= min_leaf_size) & (size - right_size >= min_leaf_size)
    cuts = recipe.cuts(level.lots[leaf[starts]], feature[starts])
    if cuts is not None:
        min_bin = np.where(right_size[starts] < size[starts], 0, bins[starts])
        random_threshold = min_bin + (
            cuts * (bins[starts + lengths - 1] - min_bin)
        ).astype(int)
        random_threshold = np.repeat(random_threshold, lengths)
        is_valid &= (threshold <= random_threshold) & (random_threshold < bins)
        threshold = random_threshold

    # Gain is the decrease in weighted squared error, or half that in Gini impurity for two classes.
    denominator = np.where(
        is_valid, weight * right_weight * (weight - right_weight), np.inf
    )
    gain = (right_target * weight - target * right_weight) ** 2 / denominator
    candidates = np.flatnonzero(is_valid & (gain > recipe.least_gain * weight))
    candidate_leaf = leaf[candidates]
    num_sampled = recipe.drawn(level.width)
    rank = feature[candidates]
    if num_sampled < level.width:
        rank = level.places(candidate_leaf, rank)
    is_eligible = (rank < num_sampled) | (rank == _min_per_run(candidate_leaf, rank))
    candidates, candidate_leaf, rank = _filter_arrays(
        is_eligible, candidates, candidate_leaf, rank
    )
    is_best = -gain[candidates] == _min_per_run(candidate_leaf, -gain[candidates])
    candidates, candidate_leaf, rank = _filter_arrays(
        is_best, candidates, candidate_leaf, rank
    )
    best = candidates[
        np.lexsort((rank, candidate_leaf))[_find_run_starts(candidate_leaf)]
    ]
    columns = {"leaf": leaf, "feature": feature, "bin": threshold, "gain": gain}
    columns["first"], columns["second"] = right_sums.T
    return {name: column[best] for name, column in columns.items()}


def _to_buffer(array: np.ndarray) -> bytes:
    """Serialize an array, downcasting counts to the smallest lossless dtype."""
    if array.min() >= 0 and (max_value := array.max()) < 2**32:
        downcast = array.astype(np.min_scalar_type(int(max_value)))
        array = downcast if np.array_equal(downcast, array) else array
    return array.tobytes() + array.dtype.char.encode()


def _from_buffer(buffer: pa.Buffer) -> np.ndarray:
    return np.frombuffer(buffer[:-1], chr(buffer[-1]))


def _serialize_histogram(
    grove: int, shard: int, cells: np.ndarray, *sums: np.ndarray
) -> pa.RecordBatch:
    values = grove, shard, *map(_to_buffer, (np.diff(cells, prepend=0), *sums))
    return pa.record_batch(
        [[value] for value in values], ["grove", "shard", *Histogram._fields]
    )


def _merge_histogram_batches(batches: Batches) -> Histogram:
    """Deserialize and sum a shard's partial histograms."""
    settle_worker()
    histograms: list[Histogram] = []
    for batch in batches:
        for parts in zip(*batch.columns[2:5]):
            cell_deltas, *sums = (_from_buffer(part.as_buffer()) for part in parts)
            histograms.append(Histogram(cell_deltas.cumsum(dtype=np.int64), *sums))
        histograms = [_merge_histograms(histograms)]
    cells, *sums = histograms[0]
    return Histogram(cells, *(part.astype(float, copy=False) for part in sums))


def _merged(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
    yield _serialize_histogram(
        key[0].as_py(), key[1].as_py(), *_merge_histogram_batches(batches)
    )


def _shard_histograms(
    buffered: Mapping[int, list[Histogram]], levels: Mapping[int, _Level]
) -> Batches:
    for fit_idx, histograms in buffered.items():
        merged = _merge_histograms(histograms)
        shards = levels[fit_idx].shards[
            merged.cells // (levels[fit_idx].width * MAX_BINS)
        ]
        for start, end in pairwise([*_find_run_starts(shards), len(shards)]):
            yield _serialize_histogram(
                fit_idx, shards[start], *(array[start:end] for array in merged)
            )


def _next_splits(passes: PassRunner, levels: Mapping[int, _Level]) -> pa.Table:
    matrix = passes.matrix
    levels_bc = broadcast_model(matrix.rows.sparkSession, levels)
    build_batch_histograms = passes.per_batch(_build_histograms)
    is_dense = any(
        isinstance(step, Projection) for fit in passes.fits for step in fit.steps
    )
    is_wide = any(fit.width >= _MOST_FOLLOWED_FEATURES for fit in passes.fits)
    uses_all_features = any(level.recipe.counts_alike for level in levels.values())
    batch_bytes = 0 if is_dense or is_wide or uses_all_features else _SPARSE_BATCH_BYTES

    def aggregate_partition(batches: Batches) -> Batches:
        buffered, num_cells = defaultdict(list), 0
        for batch in joined(batches, batch_bytes):
            for fit_idx, histograms in build_batch_histograms(batch, levels_bc.value):
                for histogram in histograms:
                    buffered[fit_idx].append(histogram)
                    num_cells += len(histogram.cells)
                if num_cells > _HELD_CELLS:
                    yield from _shard_histograms(buffered, levels_bc.value)
                    buffered, num_cells = defaultdict(list), 0
        yield from _shard_histograms(buffered, levels_bc.value)

    def find_shard_splits(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        splits = _find_best_splits(
            levels_bc.value[key[0].as_py()], *_merge_histogram_batches(batches)
        )
        yield pa.record_batch(
            {"grove": pa.repeat(key[0], len(splits["leaf"])), **splits}
        )

    hist_df = matrix.map_batches(aggregate_partition, _HISTOGRAM_SCHEMA)
    num_partials = matrix.partitions + matrix.size // _BATCH_ROWS
    while num_partials > FAN_IN:
        num_partials = math.ceil(num_partials / FAN_IN)
        salt = F.pmod(F.xxhash64("cells", "first", "second"), F.lit(num_partials))
        salted = hist_df.withColumn("salt", salt).groupBy("grove", "shard", "salt")
        hist_df = salted.applyInArrow(_merged, _HISTOGRAM_SCHEMA)
    grouped = hist_df.repartition(matrix.partitions, "grove", "shard").groupBy(
        "grove", "shard"
    )
    best_splits = grouped.applyInArrow(find_shard_splits, _SPLITS_SCHEMA).toArrow()
    levels_bc.destroy()
    return best_splits


def _build_level(
    grove: TreeEnsemble,
    recipe: TreeStrategy,
    width: int,
    leaves: np.ndarray,
    depths: np.ndarray,
    is_retry: np.ndarray,
    paths: Paths,
    prev_canonical: np.ndarray,
) -> _Level:
    """Build a level of splittable leaves; ``is_retry`` marks those whose feature sample failed."""
    totals = grove.totals()[leaves]
    num_sampled = recipe.drawn(width)
    order = np.lexsort((leaves, grove.tree[leaves]))
    order = order[(recipe.may_split(totals) & (depths < recipe.depth))[order]]
    leaves = leaves[order]
    depths = depths[order]
    totals = totals[order]
    full_scan = (
        is_retry[order]
        | (recipe.moments(totals)[2] <= _SMALL_LEAF_THRESHOLD)
        | (num_sampled == width)
    )
    seeds = (uniform(recipe.seed, recipe.first_tree, leaves, depths) * 2**53).astype(
        np.int64
    )
    paths = paths.only(order)
    canonical = np.arange(len(leaves))
    if recipe.counts_alike:
        parent, threshold, is_above = paths.steps[-1]
        path_keys = (
            prev_canonical[parent] * width * MAX_BINS + threshold
        ) * 2 + is_above
        _, first_indices, inverse = np.unique(
            path_keys, return_index=True, return_inverse=True
        )
        canonical = first_indices[inverse]
    num_features = np.where(full_scan, width, num_sampled) * np.bincount(
        canonical, minlength=len(canonical)
    )
    shards = np.cumsum(num_features) * MAX_BINS // _SHARD_CELLS
    leaf_fields = (
        leaves,
        grove.tree[leaves],
        totals,
        depths,
        full_scan,
        seeds,
        shards,
        canonical,
    )
    sizes = recipe.moments(grove.received)[2]
    avg_moves = sizes[grove.trees :].sum() / max(sizes[: grove.trees].sum(), 1)
    return _Level(recipe, width, paths, *leaf_fields, avg_moves)


def _apply_splits(
    grove: TreeEnsemble, level: _Level, splits: pa.Table, number: int
) -> tuple[TreeEnsemble, _Level]:
    columns = splits.sort_by("leaf").columns[1:]
    split_idx, feature, threshold, gain, *right_sums = (
        column.to_numpy() for column in columns
    )
    location = (
        level.trees[split_idx],
        np.full(len(split_idx), number),
        level.leaves[split_idx],
    )
    size = level.recipe.moments(level.totals[split_idx])[2]
    updated = grove.extended(
        TreeEnsemble(
            *location, feature, threshold, gain, size, np.column_stack(right_sums)
        )
    )
    retry_idx = np.setdiff1d(
        np.flatnonzero(~level.thorough), split_idx, assume_unique=True
    )
    new_leaves = np.arange(len(grove.tree), len(updated.tree))
    leaves = np.concatenate(
        [level.leaves[retry_idx], level.leaves[split_idx], new_leaves]
    )
    depths = np.concatenate(
        [level.depths[retry_idx], np.tile(level.depths[split_idx] + 1, 2)]
    )
    is_retry = np.arange(len(leaves)) < len(retry_idx)
    child_steps = (
        PathStep.at(split_idx, feature, threshold, above) for above in (False, True)
    )
    paths = level.paths.then(PathStep.straight_on(retry_idx), *child_steps)
    state = leaves, depths, is_retry, paths, level.alike
    return updated, _build_level(updated, level.recipe, level.width, *state)


def _group_into_jobs(levels: Mapping[int, _Level]) -> list[dict[int, _Level]]:
    jobs, total_bytes = defaultdict(dict), 0
    for fit_idx, level in levels.items():
        if len(level.leaves):
            jobs[total_bytes // _JOB_BYTES][fit_idx] = level
            total_bytes += pickled_size(level)
    return list(jobs.values())


def grow_trees(
    passes: PassRunner, strategies: Mapping[int, TreeStrategy]
) -> dict[int, TreeEnsemble]:
    """Grow a tree ensemble for each fit index, sharing Spark jobs within a broadcast size budget."""
    ensembles, levels = {}, {}
    for idx, (totals,) in passes.sum(_compute_root_sums, strategies).items():
        roots, ensembles[idx] = np.arange(len(totals)), TreeEnsemble.of_roots(totals)
        state = roots, np.zeros(len(roots), np.int16), np.zeros(len(roots), bool)
        width = passes.fits[idx].width
        paths = Paths.to_roots(len(roots))
        levels[idx] = _build_level(
            ensembles[idx], strategies[idx], width, *state, paths, np.zeros(1, int)
        )
    for level_number in count(1):
        if not (jobs := _group_into_jobs(levels)):
            return ensembles
        for job in jobs:
            splits = _next_splits(passes, job)
            for idx, level in job.items():
                fit_splits = splits.filter(splits["grove"].to_numpy() == idx)
                ensembles[idx], levels[idx] = _apply_splits(
                    ensembles[idx], level, fit_splits, level_number
                )
