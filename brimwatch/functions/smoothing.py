"""Least-squares fitting of exponential smoothing models, with or without a linear trend (Holt, 1957).

The recurrence runs once per value and (alpha, beta) pair, which is too slow for Spark's interpreted
higher-order array functions, so only this step runs in NumPy on Arrow batches. Smoothing weights are chosen
by grid search, optionally refined on successively finer grids around the best point. For fixed weights the
errors are linear in the initial state, so the optimal initial state has a closed-form solution. All
arithmetic on series is element-wise, so a fit never depends on the other series in its batch.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

FIT_FIELDS = (
    "alpha",
    "beta",
    "initial_level",
    "initial_trend",
    "final_level",
    "final_trend",
    "sse",
)

# Approximate number of states (series x grid points) per batch, chosen to fit in the CPU cache.
_STATES_PER_BATCH = 32_000


class _SeriesBatch(NamedTuple):
    """Series that are fitted together. The fit at output index `fits[i]` uses `values[:lengths[i], series[i]]`."""

    values: np.ndarray
    fits: np.ndarray
    series: np.ndarray
    lengths: np.ndarray


def _build_parameter_grid(points: np.ndarray, trended: bool) -> list[np.ndarray]:
    """Return alpha and beta row vectors covering every pair of `points`. Beta is 0 unless `trended`."""
    return [
        axis.reshape(1, -1)
        for axis in np.meshgrid(points, points if trended else 0.0, indexing="ij")
    ]


def smoothing_fits(
    values: Column | str,
    lengths: Column | str,
    trended: bool,
    weight_steps: int,
    refinements: int = 0,
) -> Column:
    """Return an array with one fit to the first n `values` for each n in the array `lengths` (n >= 2)."""
    alpha, beta = _build_parameter_grid(
        np.arange(weight_steps + 1) / weight_steps, trended
    )

    @F.arrow_udf(
        f"array<struct<{', '.join(f'{name}: double' for name in FIT_FIELDS)}>>"
    )
    def fit_smoothing(series: pa.Array, fit_lengths: pa.Array) -> pa.Array:
        offsets = np.concatenate([[0], np.cumsum(fit_lengths.value_lengths())]).astype(
            np.int32
        )
        fits = np.empty((len(FIT_FIELDS), offsets[-1]))
        for batch in _batch_series(
            series, fit_lengths, math.ceil(_STATES_PER_BATCH / alpha.size)
        ):
            parameters = _grid_search_parameters(batch, alpha, beta, trended)
            for refinement in range(1, refinements + 1):
                parameters = _refine_parameters(
                    batch, parameters, 0.5**refinement / weight_steps, trended
                )
            fits[:, batch.fits] = np.vstack(
                [parameters, _evaluate_parameters(batch, *parameters)]
            )
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(list(fits), names=FIT_FIELDS)
        )

    return fit_smoothing(values, lengths)


def _batch_series(
    series: pa.ListArray, fit_lengths: pa.ListArray, max_series: int
) -> Iterator[_SeriesBatch]:
    """Batch the series to be fitted by similar length, padding shorter ones with their last value."""
    values = series.flatten().to_numpy()
    sizes = series.value_lengths().to_numpy()
    starts = np.cumsum(sizes) - sizes
    lengths = fit_lengths.flatten().to_numpy()
    series_ids = np.repeat(np.arange(len(series)), fit_lengths.value_lengths())
    size_buckets = np.log2(sizes[series_ids]).astype(int)
    for bucket in np.unique(size_buckets):
        bucket_series = np.unique(series_ids[size_buckets == bucket])
        for batch_series in np.array_split(
            bucket_series, math.ceil(len(bucket_series) / max_series)
        ):
            fits = np.flatnonzero(np.isin(series_ids, batch_series))
            steps = np.arange(lengths[fits].max())[:, None]
            padded = values[
                starts[batch_series] + np.minimum(steps, sizes[batch_series] - 1)
            ]
            yield _SeriesBatch(
                padded,
                fits,
                np.searchsorted(batch_series, series_ids[fits]),
                lengths[fits],
            )


def _update_state(level, trend, value, alpha, beta):
    """Return the level, trend and error after one smoothing step. With alpha = 1 the level equals `value` exactly."""
    error = value - (level + trend)
    return value - (1 - alpha) * error, trend + alpha * beta * error, error


def _grid_search_parameters(
    batch: _SeriesBatch, alpha: np.ndarray, beta: np.ndarray, trended: bool
) -> np.ndarray:
    """Return the best alpha, beta, initial level and initial trend as rows, with one column per fit.

    Each series is smoothed from an initial guess under all candidate weights, while tracking the errors caused
    by a unit change in each initial value. Their sums of products form the normal equations for the optimal
    correction to the guess. `alpha` and `beta` have either one row shared by all series or one row per series.
    """
    n_unknowns = 2 if trended else 1
    slope = (batch.values[1] - batch.values[0]) * trended
    initial_guess = np.stack([batch.values[0] - slope, slope])
    level, trend = initial_guess[:, :, None]
    unit_level, unit_trend = np.eye(2)[:, :n_unknowns, None, None]
    sse = np.zeros((batch.values.shape[1], alpha.shape[1]))  # shape: (series, weights)
    products = np.zeros((n_unknowns, *sse.shape))  # shape: (unknowns, series, weights)
    gram = np.zeros(
        (n_unknowns, n_unknowns, *alpha.shape)
    )  # shape: (unknowns, unknowns, rows, weights)
    best_parameters = np.vstack(
        [np.empty((2, len(batch.fits))), initial_guess[:, batch.series]]
    )
    for n_obs, values in enumerate(batch.values, start=1):
        level, trend, error = _update_state(level, trend, values[:, None], alpha, beta)
        unit_level, unit_trend, unit_error = _update_state(
            unit_level, unit_trend, 0.0, alpha, beta
        )
        sse += error * error
        products += unit_error * error
        gram += unit_error[:, None] * unit_error
        ready_fits = np.flatnonzero(batch.lengths == n_obs)
        if ready_fits.size:
            rhs = products[:, batch.series[ready_fits]]
            rows = batch.series[ready_fits] if len(alpha) > 1 else [0]
            correction = -(np.linalg.inv(gram[:, :, rows].T).T * rhs).sum(axis=1)
            best_index = (
                sse[batch.series[ready_fits]] + (correction * rhs).sum(axis=0)
            ).argmin(axis=1)
            best_parameters[:2, ready_fits] = (
                alpha[rows, best_index],
                beta[rows, best_index],
            )
            best_parameters[2 : 2 + n_unknowns, ready_fits] += correction[
                :, np.arange(ready_fits.size), best_index
            ]
    return best_parameters


def _refine_parameters(
    batch: _SeriesBatch, parameters: np.ndarray, step: float, trended: bool
) -> np.ndarray:
    """Return the best parameters within two steps of each fit's current weights. Ties keep the current weights."""
    offsets = _build_parameter_grid(np.array([0, -1, 1, -2, 2]) * step, trended)
    alpha, beta = (
        np.clip(centre[:, None] + offset, 0, 1)
        for centre, offset in zip(parameters, offsets)
    )
    per_fit_batch = batch._replace(
        values=batch.values[:, batch.series], series=np.arange(len(batch.fits))
    )
    return _grid_search_parameters(per_fit_batch, alpha, beta, trended)


def _evaluate_parameters(
    batch: _SeriesBatch,
    alpha: np.ndarray,
    beta: np.ndarray,
    level: np.ndarray,
    trend: np.ndarray,
) -> np.ndarray:
    """Return the final level, final trend and sum of squared errors as rows, with one column per fit."""
    state = np.stack([level, trend, np.zeros(len(batch.fits))])
    for n_obs, values in enumerate(batch.values, start=1):
        level, trend, error = _update_state(
            state[0], state[1], values[batch.series], alpha, beta
        )
        state = np.where(
            n_obs <= batch.lengths, [level, trend, state[2] + error * error], state
        )
    return state
