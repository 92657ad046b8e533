"""Python reference implementation of the forecasting logic. Runs one series at a time, favoring clarity over speed."""

import math
from collections import defaultdict
from statistics import fmean

import numpy as np

WEIGHTS = [step / 10 for step in range(11)]


def is_present(value):
    return value is not None and not math.isnan(value)


def build_histories(readings):
    """Return each cluster's latest reading per date, in date order, excluding those with missing used capacity."""
    oldest_first = sorted(readings, key=lambda row: row["reading_id"])
    latest = {(row["cluster_name"], row["reading_date"]): row for row in oldest_first}
    histories = defaultdict(list)
    for (cluster, _), row in sorted(latest.items()):
        if is_present(row["used_capacity_tb"]):
            histories[cluster].append(row)
    return dict(histories)


def series(readings):
    return {
        cluster: [row["used_capacity_tb"] for row in rows]
        for cluster, rows in build_histories(readings).items()
    }


def smooth(values, alpha, beta, level, trend):
    """Apply exponential smoothing and return the one-step-ahead predictions and the final level and trend."""
    beta = beta or 0.0
    trend = trend or 0.0
    predictions = []
    for value in values:
        predictions.append(level + trend)
        error = value - predictions[-1]
        level = predictions[-1] + alpha * error
        trend = trend + alpha * beta * error
    return predictions, level, trend


def squared_error(values, predictions):
    return sum(
        (value - prediction) ** 2 for value, prediction in zip(values, predictions)
    )


def least_squared_error(values, trended):
    """Return the minimum sum of squared errors over the smoothing weight grid and all initial states."""
    min_sse, zeros = math.inf, [0.0] * len(values)
    for alpha in WEIGHTS:
        for beta in WEIGHTS if trended else [0.0]:
            residuals = np.subtract(values, smooth(values, alpha, beta, 0.0, 0.0)[0])
            initial_states = [(1.0, 0.0), (0.0, 1.0)] if trended else [(1.0, 0.0)]
            design_matrix = np.transpose(
                [smooth(zeros, alpha, beta, *state)[0] for state in initial_states]
            )
            min_sse = min(
                min_sse,
                squared_error(
                    residuals,
                    design_matrix @ np.linalg.lstsq(design_matrix, residuals)[0],
                ),
            )
    return min_sse


def least_squared_error_in_hundredths(values, trended):
    """Compute `least_squared_error` with a grid step of 0.01, vectorized over all (alpha, beta) pairs."""
    weights = np.arange(101) / 100
    alpha, beta = (
        axis.ravel() for axis in np.meshgrid(weights, weights if trended else 0.0)
    )

    def iter_predictions(inputs, level, trend):
        for value in inputs:
            yield (prediction := level + trend + 0 * alpha)
            level = prediction + alpha * (value - prediction)
            trend = trend + alpha * beta * (value - prediction)

    residuals = np.subtract(
        values, np.transpose(list(iter_predictions(values, values[0], 0.0)))
    )[:, :, None]
    initial_states = [(1.0, 0.0), (0.0, 1.0)] if trended else [(1.0, 0.0)]
    basis = np.linalg.qr(
        np.transpose(
            [
                list(iter_predictions([0.0] * len(values), *state))
                for state in initial_states
            ]
        )
    ).Q
    return ((residuals - basis @ (basis.mT @ residuals)) ** 2).sum(axis=(1, 2)).min()


def split(values):
    train_size = max(1, len(values) * 4 // 5)
    return values[:train_size], values[train_size:] or values


def predict(row, train, horizon):
    """Forecast `horizon` steps past `train` using the model and parameters in a backtest row."""
    if row.model_name == "naive":
        return [train[-1]] * horizon
    if row.model_name == "moving_average_7d":
        return [fmean(train[-7:])] * horizon
    _, level, trend = smooth(
        train, row.alpha, row.beta, row.initial_level, row.initial_trend
    )
    return [level + step * trend for step in range(1, horizon + 1)]


def compute_error_metrics(actuals, predictions):
    errors = [actual - prediction for actual, prediction in zip(actuals, predictions)]
    abs_pct_errors = [
        abs(error / actual) * 100 for error, actual in zip(errors, actuals) if actual
    ]
    return (
        fmean(map(abs, errors)),
        math.sqrt(fmean(error**2 for error in errors)),
        fmean(abs_pct_errors) if abs_pct_errors else None,
    )
