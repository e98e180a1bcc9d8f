"""Distributed gradient boosting, where each tree needs global aggregates under the previous trees.

A booster is a generator that yields an aggregator, receives the result, and appends its trees to a
list. Final models are always trained data-parallel on the full dataset: each aggregation pass is
one Spark job with at most one task per core. Training takes thousands of these jobs, so the
boosters of all folds share them, and the rows are binned once and cached with their margins as an
RDD of bounded-size blocks. With DataFrames, query planning would cost more than the job itself.
Histograms are merged and splits are selected on the executors, so a job returns only a few numbers
regardless of row count, feature count or cluster size.

The dozens of cross-validation boosters are trained task-parallel instead. Each runs as one task
and receives a bounded sample of binned rows through a shuffle. Rows are never collected to the
driver.
"""

from __future__ import annotations

import math
import pickle
from collections import defaultdict, deque
from collections.abc import Callable, Generator, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import count, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from hamsift.models.parts import Serializable
from hamsift.models.passes import (
    FAN_IN,
    FitSpec,
    PassRunner,
    Sums,
    TrainingMatrix,
    BatchView,
)
from hamsift.models.shallow_trees import ShallowTree, ShallowTrees, add_tree_outputs
from hamsift.models.sparse import SparseRows, gather
from hamsift.operators.features import NO_FOLD
from hamsift.session import settle_worker

LEAST_PARTITION_ROWS = 12_000
# Samples with too many non-zero values for a single task fall back to data-parallel training.
MOST_TASK_ENTRIES = 1 << 23

_PASSES_PER_UPDATE = 24
_UPDATES_PER_CHECKPOINT = 10
# Small enough for a block's row indices to fit in two bytes.
_BATCHES_PER_BLOCK = 6
# Approximate number of values to gather and sum per chunk, sized to fit in the CPU cache.
_CACHED_ENTRIES = 1 << 14
# Up to this many partitions, merge partial aggregates on the driver to avoid a shuffle.
_MOST_COLLECTED_PARTITIONS = 3
# Maximum number of consecutive passes that an aggregator's result can depend on.
MAX_LOOKBACK_PASSES = 3


class BinnedBlock(NamedTuple):
    """A block of binned rows for one fit.

    Entries of ``inputs.T`` are grouped into (feature, bin) cells with offsets ``cell_starts``.
    """

    inputs: SparseRows
    cell_starts: np.ndarray
    labels: np.ndarray
    validation: np.ndarray
    draws: np.ndarray

    @classmethod
    def joined(cls, serialized_blocks: Iterable[bytes]) -> BinnedBlock:
        parts, *columns = zip(*map(pickle.loads, serialized_blocks))
        inputs = SparseRows.stacked(parts).narrowed(with_transpose=True)
        bins, starts = inputs.T.values, inputs.T.starts
        cell_starts = np.union1d(
            starts[starts < len(bins)], 1 + np.flatnonzero(bins[1:] != bins[:-1])
        )
        return cls(inputs, cell_starts, *map(np.concatenate, columns))

    def by_cell(self, row_values: np.ndarray, bins: int) -> np.ndarray:
        """Sum per-row values by feature and bin."""
        by_feature = self.inputs.T
        starts = self.cell_starts
        cells_per_feature = np.diff(starts.searchsorted(by_feature.starts))
        features = np.arange(len(by_feature)).repeat(cells_per_feature)
        sums = np.zeros((len(by_feature), bins), row_values.dtype)
        cells = features * bins + gather(by_feature.values, starts)
        bounds = np.append(starts, len(by_feature.columns))
        chunk_starts = starts.searchsorted(np.arange(0, bounds[-1], _CACHED_ENTRIES))
        for start, end in pairwise(np.union1d(chunk_starts, len(starts)).tolist()):
            entry_values = gather(
                row_values, by_feature.columns[bounds[start] : bounds[end]]
            )
            cell_sums = np.add.reduceat(entry_values, starts[start:end] - starts[start])
            sums.put(cells[start:end], cell_sums)
        return sums


class Aggregator:
    """A booster's aggregation over all rows; ``earlier`` is the number of prior passes it needs."""

    earlier = 0

    def __call__(self, block: BinnedBlock, margins: np.ndarray) -> Sums:
        raise NotImplementedError

    def answer(self, *totals: Sums) -> Sums:
        """Compute the booster's result from the global sums; runs wherever they are merged.

        ``totals`` is ordered from the oldest pass to the current one.
        """
        return totals[-1]


BoostingLoop = Generator[Aggregator, Sums, None]
Booster = Callable[[list[ShallowTree]], BoostingLoop]
# A block with the margins of its fit's boosters, and the trees not yet applied to the margins.
BlockState = tuple[BinnedBlock, Mapping[int, np.ndarray]]
RecentTrees = Mapping[int, Sequence[ShallowTree]]
# A pass number and the partial sums for each booster.
PartialAggregate = tuple[int, Mapping[int, list]]


def quantize_for_sum(values: np.ndarray) -> np.ndarray:
    """Round values to multiples of 2 ** -24 so that their sums are independent of row order."""
    return np.rint(values * 2.0**24) * 2.0**-24


def _serialize_block(view: BatchView, _: None) -> bytes:
    labels = view["is_spam"].astype(np.int8)
    return pickle.dumps(
        (view.inputs.narrowed(), labels, view["validation"], view["draw"])
    )


def _build_blocks(runner: PassRunner, numbers: Iterable[int]) -> DataFrame:
    """Return one serialized ``block`` per batch and requested ``fit`` index."""
    serialize_batch = runner.per_batch(_serialize_block)
    requested_fits = dict.fromkeys(numbers)

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fit_idx, block in serialize_batch(batch, requested_fits):
                yield pa.record_batch({"fit": [fit_idx], "block": [block]})

    return runner.matrix.map_batches(serialize_batches, "fit long, block binary")


def _group_boosters_by_fit(
    runner: PassRunner, fits: Sequence[FitSpec]
) -> list[list[int]]:
    """Return the booster indices for each of the runner's fits."""
    return [
        [idx for idx, booster_fit in enumerate(fits) if booster_fit is fit]
        for fit in runner.fits
    ]


def _init_states(
    by_fit: Sequence[Sequence[int]], rows: Iterable[Row]
) -> Iterator[BlockState]:
    buffers = defaultdict(list)

    def flush_buffer(fit_idx: int) -> BlockState:
        block = BinnedBlock.joined(buffers.pop(fit_idx))
        return block, dict.fromkeys(by_fit[fit_idx], np.zeros(len(block.labels)))

    for fit_idx, serialized_block in rows:
        buffers[fit_idx].append(serialized_block)
        if len(buffers[fit_idx]) == _BATCHES_PER_BLOCK:
            yield flush_buffer(fit_idx)
    yield from map(flush_buffer, list(buffers))


def _update_margins(recent: RecentTrees, state: BlockState) -> BlockState:
    settle_worker()
    block, margins = state
    active = (idx for idx in margins if idx in recent)
    return block, {
        idx: add_tree_outputs(margins[idx], recent[idx], block.inputs) for idx in active
    }


def _to_sparse(sums: np.ndarray) -> tuple:
    indices = np.flatnonzero(sums != 0)
    return sums.shape, indices.astype(np.min_scalar_type(sums.size)), sums.take(indices)


def _compress_totals(totals: Mapping[int, Sums]) -> dict[int, list]:
    return {idx: [*map(_to_sparse, sums)] for idx, sums in totals.items()}


def _aggregate_partition(
    number: int,
    recent: RecentTrees,
    wanted: Mapping[int, Aggregator],
    states: Iterable[BlockState],
) -> Iterator[PartialAggregate]:
    totals: dict[int, Sums] = {}
    for block, margins in map(partial(_update_margins, recent), states):
        for idx, booster_margins in margins.items():
            sums = [
                np.asarray(part, float) for part in wanted[idx](block, booster_margins)
            ]
            totals[idx] = [*map(np.add, totals[idx], sums)] if idx in totals else sums
    if totals:
        yield number, _compress_totals(totals)


def _total(partials: Sequence[tuple]) -> np.ndarray:
    (shape, *_), indices, values = zip(*partials)
    totals = np.bincount(
        np.concatenate(indices), np.concatenate(values), math.prod(shape)
    )
    return totals.astype(float, copy=False).reshape(shape)


def _merge_partials(partials: Sequence[Mapping[int, list]]) -> dict[int, Sums]:
    return {
        idx: [*map(_total, zip(*(sums[idx] for sums in partials if idx in sums)))]
        for idx in sorted(set().union(*partials))
    }


def _merge_partials_by_pass(
    partials: Iterable[PartialAggregate],
) -> dict[int, dict[int, Sums]]:
    by_pass: dict[int, list] = {}
    for pass_idx, sums in partials:
        by_pass.setdefault(pass_idx, []).append(sums)
    return {
        pass_idx: _merge_partials(by_pass[pass_idx]) for pass_idx in sorted(by_pass)
    }


def _finalize_aggregates(
    wanted: Mapping[int, Aggregator], history: Iterable[Mapping[int, Sums]]
) -> dict[int, Sums]:
    pass_totals = list(history)
    return {
        idx: aggregator.answer(
            *(totals[idx] for totals in pass_totals[-1 - aggregator.earlier :])
        )
        for idx, aggregator in wanted.items()
    }


def _merged(partials: Iterable[PartialAggregate]) -> Iterator[PartialAggregate]:
    settle_worker()
    for pass_idx, totals in _merge_partials_by_pass(partials).items():
        yield pass_idx, _compress_totals(totals)


def _finalize_partition(
    wanted: Mapping[int, Aggregator], partials: Iterable[PartialAggregate]
) -> Iterator[dict[int, list]]:
    settle_worker()
    yield _compress_totals(
        _finalize_aggregates(wanted, _merge_partials_by_pass(partials).values())
    )


def _summed(
    measured: RDD[PartialAggregate],
    partitions: int,
    wanted: Mapping[int, Aggregator],
    history: deque,
) -> dict[int, Sums]:
    """Return each booster's result. Shuffle output in ``history`` is reused, not recomputed."""
    if partitions <= _MOST_COLLECTED_PARTITIONS:
        history.extend(_merge_partials_by_pass(measured.collect()).values())
        return _finalize_aggregates(wanted, history)
    while partitions > FAN_IN:
        partitions = math.ceil(partitions / FAN_IN)
        measured = measured.repartition(partitions).mapPartitions(_merged)
    history.append(shuffled_rdd := measured.repartition(1))
    if lookback := max(aggregator.earlier for aggregator in wanted.values()):
        shuffled_rdd = shuffled_rdd.context.union(
            list(history)[-1 - lookback :]
        ).coalesce(1)
    return _merge_partials(
        shuffled_rdd.mapPartitions(partial(_finalize_partition, wanted)).collect()
    )


def _advance_boosters(
    loops: Sequence[BoostingLoop], sums: Mapping[int, Sums | None]
) -> dict[int, Aggregator]:
    """Send each booster its sums and return the next aggregators, omitting finished boosters."""
    aggregators = {}
    for idx, booster_sums in sums.items():
        try:
            aggregators[idx] = loops[idx].send(booster_sums)
        except StopIteration:
            continue
    return aggregators


def _train_data_parallel(
    runner: PassRunner,
    fits: Sequence[FitSpec],
    boosters: Sequence[Booster],
    start: Sequence[ShallowTree],
) -> list[ShallowTrees]:
    matrix = runner.matrix
    by_fit = _group_boosters_by_fit(runner, fits)
    # Use at most one task per core: a second wave of these short tasks would double the pass time.
    cores = max(matrix.rows.sparkSession.sparkContext.defaultParallelism, 2)
    partitions = min(
        max(matrix.size // LEAST_PARTITION_ROWS, 2), matrix.partitions, cores
    )
    blocks_df = _build_blocks(runner, range(len(by_fit)))
    repartition_fn = (
        blocks_df.repartition if matrix.partitions > cores else blocks_df.coalesce
    )
    states = repartition_fn(partitions).rdd.mapPartitions(partial(_init_states, by_fit))
    return _run_boosting_passes(states, partitions, boosters, start)


def _run_boosting_passes(
    states: RDD[BlockState],
    partitions: int,
    boosters: Sequence[Booster],
    start: Sequence[ShallowTree],
) -> list[ShallowTrees]:
    """Run the boosters, updating cached margins periodically and checkpointing less often."""
    trees, num_applied = [list(start) for _ in boosters], [0] * len(boosters)
    loops = [booster(booster_trees) for booster, booster_trees in zip(boosters, trees)]
    aggregators, prev_states = (
        _advance_boosters(loops, dict.fromkeys(range(len(boosters)))),
        states,
    )
    history = deque(maxlen=MAX_LOOKBACK_PASSES)

    def get_recent_trees() -> RecentTrees:
        return {idx: trees[idx][num_applied[idx] :] for idx in aggregators}

    try:
        for update_idx in count():
            prev_states.unpersist()
            prev_states, states = states, states.map(
                partial(_update_margins, get_recent_trees())
            )
            num_applied = list(map(len, trees))
            # The blocks are already bytes; this storage level avoids deserializing on every pass.
            states.persist(StorageLevel.MEMORY_AND_DISK_DESER)
            if update_idx % _UPDATES_PER_CHECKPOINT == 0:
                states.checkpoint()
            for pass_idx in islice(
                count(update_idx * _PASSES_PER_UPDATE), _PASSES_PER_UPDATE
            ):
                if not aggregators:
                    return list(map(ShallowTrees.of, trees))
                partials_rdd = states.mapPartitions(
                    partial(
                        _aggregate_partition, pass_idx, get_recent_trees(), aggregators
                    )
                )
                aggregators = _advance_boosters(
                    loops, _summed(partials_rdd, partitions, aggregators, history)
                )
    finally:
        prev_states.unpersist()
        states.unpersist()


def _train_task_parallel(
    runner: PassRunner,
    fits: Sequence[FitSpec],
    boosters: Sequence[Booster],
    start: Sequence[ShallowTree],
) -> list[ShallowTrees]:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        idx = table["at"][0].as_py()
        block = BinnedBlock.joined(table["block"].to_pylist())
        trees = list(start)
        loop = boosters[idx](trees)
        margins = np.zeros(len(block.labels))
        num_applied = 0
        sums = None
        history = deque(maxlen=MAX_LOOKBACK_PASSES)
        while aggregators := _advance_boosters([loop], {0: sums}):
            margins = add_tree_outputs(margins, trees[num_applied:], block.inputs)
            num_applied = len(trees)
            history.append({0: aggregators[0](block, margins)})
            sums = _finalize_aggregates(aggregators, history)[0]
        yield pa.record_batch(
            {"at": [idx], "trees": [ShallowTrees.of(trees).to_bytes()]}
        )

    by_fit = _group_boosters_by_fit(runner, fits)
    blocks_df = _build_blocks(runner, range(len(by_fit)))
    exploded_df = blocks_df.withColumn("at", F.explode(F.lit(by_fit)[F.col("fit")]))
    trees_df = exploded_df.repartitionById(len(boosters), "at").mapInArrow(
        train_partition, "at long, trees binary"
    )
    return [Serializable.from_bytes(trees) for _, trees in sorted(trees_df.collect())]


def _count_entries(view: BatchView, _: None) -> Sums:
    return (len(view.inputs.columns),)


def boost(
    matrix: TrainingMatrix,
    fits: Sequence[FitSpec],
    boosters: Sequence[Booster],
    start: Sequence[ShallowTree],
    max_trial_rows: int,
) -> list[ShallowTrees]:
    """Train each booster on its binned fit, warm-starting from the trees in ``start``.

    If every fit holds out a fold, they are tuning trials and use at most ``max_trial_rows`` rows.
    """
    distinct_fits = list(dict.fromkeys(fits))
    if all(fit.left_out != NO_FOLD for fit in fits):
        matrix = matrix.sample(max_trial_rows)
        with PassRunner(matrix, distinct_fits) as runner:
            if (
                max(size for (size,) in runner.sum(_count_entries).values())
                <= MOST_TASK_ENTRIES
            ):
                return _train_task_parallel(runner, fits, boosters, start)
    with PassRunner(matrix, distinct_fits) as runner:
        return _train_data_parallel(runner, fits, boosters, start)
