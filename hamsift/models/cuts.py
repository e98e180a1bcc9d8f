"""Select tree split thresholds from the observed values of each feature.

The first pass builds a quantile sketch per feature: a fixed number of slots, each keeping the
value with the minimum hash among those assigned to it. Sketches merge by element-wise minimum, so
they are independent of partitioning and robust to skew and outliers. The second pass computes
exact class counts between the sketched values, and the third refines the search around the cut
that best separates the classes. The final cuts are evenly spaced quantiles plus that best
threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import groupby

import numpy as np

from hamsift.models.passes import (
    FitSpec,
    PassRunner,
    Sums,
    TrainingMatrix,
    TrialGroup,
    BatchView,
    uniform,
)
from hamsift.models.sparse import SparseRows
from hamsift.models.trees import Binning, count_cuts_below

_SLOTS_PER_BIN = 4
_LEAST_SLOTS = 128
_CLOSER_CUTS = 64
_MAX_SLOTS_PER_PASS = 1 << 21


def _build_sketch(view: BatchView, slots: int) -> Sums:
    """Build a sketch with one double per slot: a log-scaled hash packed above a 32-bit value."""
    rows = SparseRows.of(view.inputs)
    slot, hash_fraction = np.divmod(
        uniform(view["draw"][rows.rows], rows.columns) * slots, 1
    )
    ranks = np.floor((np.log2(hash_fraction + 2.0**-60) + 60) * 2**14)
    entries = ranks * 2**32 + rows.values.astype(np.float32).view(np.uint32)
    sketch = np.full(rows.width * slots, np.inf)
    np.minimum.at(sketch, rows.columns * slots + slot.astype(int), entries)
    return (sketch.reshape(-1, slots),)


def _distinct(values: np.ndarray) -> np.ndarray:
    """Return each row's distinct values in ascending order, padded with infinity."""
    sorted_values = np.sort(values, axis=1)
    sorted_values[:, 1:][sorted_values[:, 1:] == sorted_values[:, :-1]] = np.inf
    return np.sort(sorted_values, axis=1)


def _get_candidate_cuts(sketch: np.ndarray) -> np.ndarray:
    """Return midpoints between sketched values, so that no frequent value falls on a cut."""
    is_filled = np.isfinite(sketch)
    values = (np.where(is_filled, sketch, 0) % 2**32).astype(np.uint32).view(np.float32)
    sorted_values = _distinct(np.where(is_filled, values.astype(float), np.inf))
    return (sorted_values[:, 1:] + sorted_values[:, :-1]) / 2


def _count_classes_per_bin(view: BatchView, cuts: np.ndarray) -> Sums:
    rows, labels, (num_features, num_cuts) = (
        SparseRows.of(view.inputs),
        view["is_spam"],
        cuts.shape,
    )
    cells = (labels[rows.rows] * num_features + rows.columns) * (
        num_cuts + 1
    ) + count_cuts_below(cuts, rows)
    bin_counts = np.bincount(cells, minlength=2 * num_features * (num_cuts + 1))
    return bin_counts.reshape(2, num_features, -1), np.bincount(labels, minlength=2)


def _find_best_cut_index(
    bin_counts: np.ndarray, class_counts: np.ndarray
) -> np.ndarray:
    """Return the index of the cut with the highest class-balanced Gini gain for each feature."""
    counts_above = bin_counts.sum(2, keepdims=True) - bin_counts.cumsum(2)[..., :-1]
    ham, spam = counts_above / np.maximum(class_counts, 1)[:, None, None]
    gains = (ham - spam) ** 2 / np.maximum((ham + spam) * (2 - ham - spam), 1e-300)
    return gains.argmax(1, keepdims=True)


def _refine_candidates(candidates: np.ndarray, best_idx: np.ndarray) -> np.ndarray:
    """Return evenly spaced cuts between each feature's best candidate and its two neighbours."""
    last_idx = np.maximum(np.isfinite(candidates).sum(1, keepdims=True) - 1, 0)
    window = np.take_along_axis(
        candidates, (best_idx + [-1, 0, 1]).clip(0, last_idx), axis=1
    )
    endpoints = np.where(np.isfinite(window), window, 0)
    grid = np.linspace(endpoints[:, :-1], endpoints[:, 1:], _CLOSER_CUTS // 2, axis=2)
    return np.where(np.isfinite(window[:, :1]), grid.reshape(len(window), -1), np.inf)


def _select_quantile_cuts(
    candidates: np.ndarray, bin_counts: np.ndarray, num_cuts: int
) -> np.ndarray:
    """Select the candidates nearest to evenly spaced quantiles, or all if at most ``num_cuts``."""
    cumulative_counts = bin_counts.sum(0).cumsum(1)
    cdf = cumulative_counts[:, :-1] / np.maximum(cumulative_counts[:, -1:], 1)
    selected = np.tile(np.arange(num_cuts), (len(candidates), 1))
    for idx, quantile in enumerate(np.linspace(0, 1, num_cuts + 2)[1:-1]):
        errors = np.where(np.isfinite(candidates), np.abs(cdf - quantile), np.inf)
        selected[:, idx] = np.where(
            np.isfinite(candidates[:, num_cuts]), errors.argmin(1), idx
        )
    return np.take_along_axis(candidates, selected, axis=1)


def _fit_binnings(
    matrix: TrainingMatrix, fits: Sequence[FitSpec], bins: int, slots: int
) -> list[Binning]:
    total_slots = slots * sum(fit.width for fit in fits)
    slots_by_fit = dict.fromkeys(range(len(fits)), slots)
    with PassRunner(matrix, fits) as runner:
        sketches = runner.sum(
            _build_sketch,
            slots_by_fit,
            values=total_slots,
            combine=np.minimum,
            exact=True,
        )
        coarse_cuts = {idx: _get_candidate_cuts(*sketches[idx]) for idx in slots_by_fit}
        coarse_counts = runner.sum(
            _count_classes_per_bin, coarse_cuts, values=2 * total_slots, exact=True
        )
        fine_cuts = {
            idx: _refine_candidates(
                coarse_cuts[idx], _find_best_cut_index(*coarse_counts[idx])
            )
            for idx in slots_by_fit
        }
        fine_counts = runner.sum(
            _count_classes_per_bin, fine_cuts, values=total_slots, exact=True
        )
    binnings = []
    for idx in slots_by_fit:
        best_cuts = np.take_along_axis(
            fine_cuts[idx], _find_best_cut_index(*fine_counts[idx]), axis=1
        )
        cuts = np.hstack(
            [
                best_cuts,
                _select_quantile_cuts(
                    coarse_cuts[idx], coarse_counts[idx][0], max(bins - 3, 0)
                ),
            ]
        )
        binnings.append(Binning(_distinct(cuts[:, : bins - 2])))
    return binnings


def build_binned_fits(
    matrix: TrainingMatrix, trials: Sequence[TrialGroup], bins: int
) -> list[FitSpec]:
    """Return each trial group's fit, appending a fitted binning unless all already end in one."""
    if all(fit.steps and isinstance(fit.steps[-1], Binning) for fit, _ in trials):
        return [fit for fit, _ in trials]
    fits = list(dict.fromkeys(fit for fit, _ in trials))
    slots = max(_SLOTS_PER_BIN * bins, _LEAST_SLOTS)
    batch_ids = dict(
        zip(fits, np.cumsum([fit.width for fit in fits]) * slots // _MAX_SLOTS_PER_PASS)
    )
    binned_fits = {}
    for _, (*batch,) in groupby(fits, batch_ids.get):
        fit_binnings = partial(_fit_binnings, matrix, batch, bins, slots)
        binned_fits |= zip(
            batch,
            map(
                FitSpec.then,
                batch,
                matrix.derived(("bins", bins, *batch), fit_binnings),
            ),
        )
    return [binned_fits[fit] for fit, _ in trials]
