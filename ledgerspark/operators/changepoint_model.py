"""Additive forecast model with a piecewise linear trend, yearly seasonality and an event effect.

The model follows Taylor and Letham, "Forecasting at Scale" (2018), with priors that reduce each fit to one small
linear solve. Spark collects each monthly series into a single row, and NumPy fits those rows on the executors.

The intercept and slope are unpenalized. Changepoint, seasonality and event coefficients are shrunk towards zero,
more strongly for noisier series; the noise variance is chosen by maximum marginal likelihood. A noise-free series
is therefore reproduced exactly, while a noisy one is not overfitted.
"""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.defaults import CATEGORY_FLEXIBILITY, MIN_SEASONAL_MONTHS
from ledgerspark.functions.dates import month_number

_COMPONENTS = ("trend", "seasonal", "event_effect", "margin")

# One changepoint per quarter, spaced further apart for very long series, and none in the last 20% of the history.
_MONTHS_PER_CHANGEPOINT = 3
_MAX_CHANGEPOINTS = 25
_CHANGEPOINT_RANGE = 0.8
_HARMONICS = np.arange(1, 6)

# Prior standard deviations, with values scaled by the series' maximum absolute value and time scaled by its span.
# The combined scale of all changepoints is ``flexibility``, and each harmonic's scale decays with its order.
_SEASONALITY_PRIOR_SCALE = 0.08
_EVENT_PRIOR_SCALE = 0.3
# The joint prior is Student-t, whose heavy tails let strong evidence of a sharp trend change override these scales.
_PRIOR_DEGREES_OF_FREEDOM = 8

_NOISE_VARIANCES = np.geomspace(1e-4, 1, 49) ** 2
_INTERVAL_WIDTH = 0.8


def fit_changepoints(
    frame: DataFrame,
    keys: Sequence[str],
    value: str = "y",
    flexibility: Column | float = CATEGORY_FLEXIBILITY,
) -> DataFrame:
    """Fit each series on the months with a non-null ``value`` and predict all of its months.

    Input and output columns match ``fit_staged``. Months may be missing, but each series needs at least one value.
    Higher ``flexibility`` allows larger trend changes; it may be a constant or one of the key columns.
    """
    payload_columns = [name for name in frame.columns if name not in (*keys, "ds")]
    series = frame.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("ds", *payload_columns))).alias("_points")
    )
    points = F.col("_points")
    fit_udf = F.pandas_udf(
        _fit_batch, ", ".join(f"{component} array<double>" for component in _COMPONENTS)
    )
    months = F.transform(points["ds"], month_number)
    fitted = series.withColumn(
        "_fit", fit_udf(months, points[value], points["is_event"], F.lit(flexibility))
    )
    zipped = F.arrays_zip(
        points,
        *(F.col("_fit")[component].alias(component) for component in _COMPONENTS),
    )
    yhat = F.col("trend") + F.col("seasonal") + F.col("event_effect")
    return fitted.select(*keys, F.inline(zipped)).select(
        *keys,
        "_points.*",
        "trend",
        "seasonal",
        "event_effect",
        yhat.alias("yhat"),
        (yhat - F.col("margin")).alias("yhat_lower"),
        (yhat + F.col("margin")).alias("yhat_upper"),
    )


def _fit_batch(
    months: pd.Series, values: pd.Series, is_event: pd.Series, flexibility: pd.Series
) -> pd.DataFrame:
    """Fit one Arrow batch of series, solving those that share a design matrix together."""
    rows_by_design = defaultdict(list)
    for row, design_inputs in enumerate(zip(months, values.map(np.isnan), is_event)):
        rows_by_design[
            (*(array.tobytes() for array in design_inputs), flexibility.iat[row])
        ].append(row)
    fits = {}
    for rows in rows_by_design.values():
        first = rows[0]
        stacked = np.stack(values.to_numpy()[rows])
        is_known = ~np.isnan(stacked[0])
        design = _ModelDesign(
            months.iat[first], is_known, is_event.iat[first], flexibility.iat[first]
        )
        fits.update(zip(rows, zip(*design.fit(stacked.compress(is_known, axis=1)))))
    return pd.DataFrame([fits[row] for row in range(len(months))], columns=_COMPONENTS)


class _ModelDesign:
    """Precomputed design matrices and factorizations, independent of the observed values."""

    def __init__(
        self,
        months: np.ndarray,
        is_known: np.ndarray,
        is_event: np.ndarray,
        flexibility: float,
    ):
        observed_months = months[is_known]
        time = (months - observed_months[0]) / max(
            observed_months[-1] - observed_months[0], 1
        )
        candidate_times = time[is_known][
            : int(_CHANGEPOINT_RANGE * len(observed_months))
        ]
        spacing = max(
            _MONTHS_PER_CHANGEPOINT, len(candidate_times) // _MAX_CHANGEPOINTS + 1
        )
        changepoints = candidate_times[spacing::spacing]
        harmonics = (
            _HARMONICS
            if len(observed_months) >= MIN_SEASONAL_MONTHS
            else _HARMONICS[:0]
        )
        angles = np.outer(np.arange(12), harmonics) * (2 * np.pi / 12)

        # Scale penalized columns by their prior standard deviation so that every coefficient has an N(0, 1) prior.
        self.is_known = is_known
        self.month_of_year = months % 12
        self.line = np.vander(time, min(len(observed_months), 2))
        self.bends = (
            np.maximum(time[:, None] - changepoints, 0)
            * flexibility
            / np.sqrt(max(len(changepoints), 1))
        )
        self.year = (
            np.hstack([np.sin(angles) / harmonics, np.cos(angles) / harmonics])
            * _SEASONALITY_PRIOR_SCALE
        )
        self.event = is_event * _EVENT_PRIOR_SCALE
        penalized = np.column_stack(
            [self.bends, self.year[self.month_of_year], self.event]
        )

        # Project the linear trend out of the penalized columns so that one SVD solves the fit at every noise level.
        self.line_solver = np.linalg.pinv(self.line[is_known])
        self.line_of_shrunk = self.line_solver @ penalized[is_known]
        detrended = penalized - self.line @ self.line_of_shrunk
        self.left, self.strength, self.right = np.linalg.svd(
            detrended[is_known], full_matrices=False
        )
        self.gain = self.strength**2 / (self.strength**2 + _NOISE_VARIANCES[:, None])
        self.freedom = len(observed_months) - self.line.shape[1]
        self.log_volume = self.freedom * np.log(_NOISE_VARIANCES) - np.log1p(
            -self.gain
        ).sum(axis=1)
        self.line_leverage = (
            self.line @ (self.line_solver @ self.line_solver.T) * self.line
        ).sum(axis=1)
        self.curved_squares = (detrended @ self.right.T) ** 2

    def fit(self, values: np.ndarray) -> tuple[np.ndarray, ...]:
        """Fit the observed values and return the ``_COMPONENTS`` for every month, with one row per series."""
        linear_weights = _rowwise_matmul(self.line_solver, values)
        detrended = values - _rowwise_matmul(self.line[self.is_known], linear_weights)
        projected = _rowwise_matmul(self.left.T, detrended)

        penalized_rss = (detrended**2).sum(axis=1, keepdims=True) - _rowwise_matmul(
            self.gain, projected**2
        )
        scale = np.maximum(np.abs(values).max(axis=1, keepdims=True), 1e-12)
        fit_loss = (_PRIOR_DEGREES_OF_FREEDOM + self.freedom) * np.log(
            _PRIOR_DEGREES_OF_FREEDOM + penalized_rss / scale**2 / _NOISE_VARIANCES
        )
        best_noise_idx = np.argmin(self.log_volume + fit_loss, axis=1)
        ridge_eigenvalues = self.strength**2 + _NOISE_VARIANCES[best_noise_idx, None]
        weights = _rowwise_matmul(
            self.right.T, projected * self.strength / ridge_eigenvalues
        )

        changepoint_weights, seasonal_weights, event_weight = np.split(
            weights, [self.bends.shape[1], -1], axis=1
        )
        linear_trend = _rowwise_matmul(
            self.line, linear_weights - _rowwise_matmul(self.line_of_shrunk, weights)
        )
        trend = linear_trend + _rowwise_matmul(self.bends, changepoint_weights)
        seasonal = (
            _rowwise_matmul(self.year, seasonal_weights)[:, self.month_of_year] + 0.0
        )
        event_effect = self.event * event_weight + 0.0
        residuals = values - (trend + seasonal + event_effect).compress(
            self.is_known, axis=1
        )
        return trend, seasonal, event_effect, self._margin(residuals, ridge_eigenvalues)

    def _margin(
        self, residuals: np.ndarray, ridge_eigenvalues: np.ndarray
    ) -> np.ndarray:
        """Return the prediction interval half-width from each series' residuals, since spending is not Gaussian.

        In-sample residuals understate the error, so they are adjusted for leverage. For unobserved months the interval
        widens with the estimate's uncertainty, and further when autocorrelation reduces the effective sample size.
        """
        leverage = self.line_leverage + _rowwise_matmul(
            self.curved_squares, 1 / ridge_eigenvalues
        )
        adjusted_residuals = np.abs(residuals) / np.sqrt(
            np.maximum(1 - leverage[:, self.is_known], 1e-6)
        )
        base_margin = np.quantile(
            adjusted_residuals, _INTERVAL_WIDTH, axis=1, method="weibull", keepdims=True
        )
        autocorr = (residuals[:, 1:] * residuals[:, :-1]).sum(axis=1) / np.maximum(
            (residuals**2).sum(axis=1), 1e-24
        )
        autocorr = np.clip(autocorr, 0, 0.9)[:, None]
        return base_margin * np.sqrt(
            1 + ~self.is_known * leverage * (1 + autocorr) / (1 - autocorr)
        )


def _rowwise_matmul(matrix: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Multiply the matrix by each row separately, so results are bitwise identical regardless of batching."""
    return (matrix @ rows[:, :, None])[:, :, 0]
