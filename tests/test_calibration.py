"""Tests for conformal prediction intervals: width, holdout coverage and absence of data leakage."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerspark import schemas
from ledgerspark.operators.calibration import calibrate_intervals, rolling_forecasts
from ledgerspark.operators.staged_model import fit_staged
from ledgerspark.plans import forecasts as jobs
from ledgerspark.queries import forecasts, forecasts_sql
from ledgerspark.sources.tables import Tables
from ledgerspark.sources.workspace import materialize
from tests.support import make_df, run_sql, values

KEY_COLUMNS = ["account_id", "category", "ds"]


def calibrate_staged_forecast(spark, series: list):
    months = [date(year, month, 1) for year in (2020, 2021) for month in range(1, 13)]
    rows = [
        (key, month, float(y))
        for key, observations in enumerate(series)
        for month, y in zip(months, observations)
    ]
    calendar_df = make_df(spark, schemas.EVENT_CALENDAR, [])
    rolling_df = rolling_forecasts(
        make_df(spark, "key int, ds date, y double", rows),
        ["key"],
        calendar_df,
        fit_staged,
    )
    return calibrate_intervals(
        materialize(rolling_df.withColumn("model", F.lit("staged")), "rolling")
    )


def test_interval_width_is_conformal_quantile_of_errors_from_earlier_cutoffs(spark):
    series = (
        np.random.default_rng(0).standard_t(3, (30, 22)) * np.arange(1, 31)[:, None]
    )

    def compute_reference_forecast(
        y: np.ndarray, cutoff: int
    ) -> tuple[np.ndarray, float]:
        coefficients = np.polyfit(np.arange(cutoff), y[:cutoff], 1)
        return (
            np.polyval(coefficients, np.arange(cutoff, cutoff + 3)),
            np.abs(y[:cutoff] - y[:cutoff].mean()).mean(),
        )

    calibrated_df = calibrate_staged_forecast(spark, series).where("key = 7")
    for is_future, cutoff in ((False, 19), (True, 22)):
        fits = [
            (y[origin : origin + 3], *compute_reference_forecast(y, origin))
            for y in series
            for origin in range(cutoff - 12, cutoff, 3)
        ]
        scaled_errors = np.sort(
            [np.abs(actual - yhat) / scale for actual, yhat, scale in fits], axis=0
        )
        yhat, scale = compute_reference_forecast(series[7], cutoff)
        _, point_forecast, upper = zip(
            *values(
                calibrated_df.where(F.col("is_future") == is_future),
                "ds",
                "yhat",
                "yhat_upper",
            )
        )
        assert np.allclose(point_forecast, yhat) and np.allclose(
            (upper - yhat) / (scaled_errors[96] * scale), 1.005, atol=0.005
        )

    series[:, -3:] *= 50
    columns = ["ds", "yhat", "yhat_lower", "yhat_upper"]
    perturbed_df = calibrate_staged_forecast(spark, series).where(
        "key = 7 and not is_future"
    )
    for perturbed_row, original_row in zip(
        values(perturbed_df, *columns),
        values(calibrated_df.where("not is_future"), *columns),
        strict=True,
    ):
        assert perturbed_row[1:] == pytest.approx(original_row[1:])


def test_falls_back_to_model_interval_without_calibration_data(spark):
    calibrated_pdf = calibrate_staged_forecast(
        spark, [[1], [1, 5, 2], [1, 5, 2, 8, 3, 4]]
    ).toPandas()
    assert sorted(zip(calibrated_pdf.key, calibrated_pdf.is_future)) == sorted(
        [(0, True), (1, True), (2, True), (2, False)] * 3
    )
    assert list(calibrated_pdf.yhat_lower) == list(calibrated_pdf.model_lower) and list(
        calibrated_pdf.yhat_upper
    ) == list(calibrated_pdf.model_upper)


def test_category_intervals_have_80_percent_holdout_coverage(
    spark, large_sample_dir, folder
):
    calibrated_pdf = jobs.calibrate_category_bands(
        Tables(spark, large_sample_dir), folder
    ).toPandas()
    assert (
        (calibrated_pdf.yhat_lower <= calibrated_pdf.yhat)
        & (calibrated_pdf.yhat <= calibrated_pdf.yhat_upper)
        & np.isfinite(calibrated_pdf.yhat_upper)
    ).all()
    report_pdf = spark.read.csv(
        f"{folder}/category_band_report", header=True, inferSchema=True
    ).toPandas()
    assert sorted(report_pdf.model) == ["bending", "staged"]
    for metrics in report_pdf.itertuples():
        holdout_pdf = calibrated_pdf[
            (calibrated_pdf.model == metrics.model) & ~calibrated_pdf.is_future
        ].sort_values("size")
        is_covered = holdout_pdf.y.between(
            holdout_pdf.yhat_lower, holdout_pdf.yhat_upper
        ).to_numpy()
        assert (
            metrics.coverage_before
            < 0.77
            <= is_covered.mean()
            == pytest.approx(metrics.coverage_after)
        )
        assert is_covered.mean() <= 0.83 and all(
            0.75 <= half.mean() <= 0.85 for half in np.array_split(is_covered, 2)
        )
    assert (
        spark.read.parquet(f"{folder}/category_calibrated_forecasts").count()
        == calibrated_pdf.is_future.sum()
    )


def test_total_spend_intervals_have_80_percent_holdout_coverage(
    spark, large_sample_dir
):
    holdout_df = forecasts.total_spend_band_calibration(spark, large_sample_dir).where(
        "not is_future"
    )
    assert (
        0.77
        <= holdout_df.selectExpr(
            "avg(int(y between yhat_lower and yhat_upper))"
        ).first()[0]
        <= 0.83
    )


def test_calibration_preserves_rows_and_point_forecasts(spark, odd_dir):
    calibrated_pdf = (
        forecasts.forecast_band_calibration(spark, odd_dir)
        .toPandas()
        .sort_values(KEY_COLUMNS)
    )
    series_pdf = run_sql(forecasts_sql.CATEGORY_MONTH_SERIES, odd_dir).to_pandas()
    holdout_pdf = series_pdf[
        series_pdf.is_test
        & (series_pdf.groupby(KEY_COLUMNS[:2]).y.transform("size") >= 4)
    ].sort_values(KEY_COLUMNS)
    future_pdf = (
        run_sql(forecasts_sql.FORECAST_STAGED, odd_dir)
        .to_pandas()
        .query("is_future")
        .sort_values(KEY_COLUMNS)
    )
    for model in ("bending", "staged"):
        model_pdf = calibrated_pdf[calibrated_pdf.model == model]
        assert (
            model_pdf[~model_pdf.is_future][[*KEY_COLUMNS, "y"]].values.tolist()
            == holdout_pdf[[*KEY_COLUMNS, "y"]].values.tolist()
        )
        assert (
            model_pdf[model_pdf.y.isna()][KEY_COLUMNS].values.tolist()
            == future_pdf[KEY_COLUMNS].values.tolist()
        )
    assert np.allclose(
        calibrated_pdf.query("model == 'staged' and is_future").yhat,
        future_pdf.yhat,
        atol=1e-4,
    )
    assert np.isfinite(calibrated_pdf[["yhat", "yhat_lower", "yhat_upper"]]).all(
        axis=None
    )
