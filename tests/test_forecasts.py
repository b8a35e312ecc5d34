"""Tests for time series preprocessing and for the changepoint model on synthetic signals and holdout months."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerspark import schemas
from ledgerspark.operators import forecasting, series
from ledgerspark.operators.changepoint_model import fit_changepoints
from ledgerspark.plans import forecasts as jobs
from ledgerspark.queries import forecasts, forecasts_sql
from ledgerspark.sources.outputs import Outputs
from ledgerspark.sources.tables import Tables
from tests.support import entry, make_df, run_sql, values, write_tables

SERIES_KEYS = ["account_id", "category"]
POINT_KEYS = [*SERIES_KEYS, "ds"]
EVENT_MONTHS = (7, 20, 29, 37)
MONTHS = np.arange(39)
SYNTHETIC_SERIES = {
    "zero": np.zeros(39),
    "one month": np.full(4, -80.0),
    "two months": -100 - 7.0 * MONTHS[:5],
    "constant": np.full(39, -80.0),
    "straight": 50 - 7.0 * MONTHS,
    "short wave": -500 + 60 * np.sin(MONTHS[:26] * np.pi / 6),
    "wave and events": -500
    + 60 * np.sin(MONTHS * np.pi / 6)
    - 200 * np.isin(MONTHS, EVENT_MONTHS),
    "bend": -100 - 20.0 * np.maximum(MONTHS - 21, 0),
}


def month(month_index: int) -> date:
    return date(2020 + month_index // 12, month_index % 12 + 1, 1)


def make_series_df(spark, series_by_name: dict):
    """Build a DataFrame of the given series, with ``y`` set to null for the last three months of each."""
    rows = [
        (
            name,
            month(month_index),
            actual,
            actual if month_index < len(actuals) - 3 else None,
            month_index in EVENT_MONTHS,
        )
        for name, actuals in series_by_name.items()
        for month_index, actual in enumerate(actuals)
    ]
    return make_df(
        spark, "name string, ds date, actual double, y double, is_event boolean", rows
    )


@pytest.fixture(scope="module")
def fitted(spark) -> dict[str, pd.DataFrame]:
    fitted_pdf = fit_changepoints(
        make_series_df(spark, SYNTHETIC_SERIES), ["name"]
    ).toPandas()
    return {name: group.sort_values("ds") for name, group in fitted_pdf.groupby("name")}


@pytest.fixture(scope="module")
def actuals(large_sample_dir) -> pd.DataFrame:
    return run_sql(forecasts_sql.CATEGORY_MONTH_SERIES, large_sample_dir).to_pandas()


def test_rolling_median_clip_and_fill(spark):
    df = make_df(
        spark,
        "name string, ds date, y double",
        [("a", month(n), 3.0**n) for n in range(4)],
    )
    smoothed_df = df.withColumns(
        {
            f"width{width}": series.rolling_median("y", ["name"], width)
            for width in (2, 3)
        }
    )
    filled_df = smoothed_df.select(
        "*", series.backfill_then_forward_fill("width3", ["name"]).alias("filled")
    )
    clipped_df = filled_df.withColumn("capped", series.clip(F.col("width2"), 3, 10))
    assert values(clipped_df, "y", "width2", "width3", "filled", "capped") == [
        (1, None, None, 3, None),
        (3, 2, 3, 3, 3),
        (9, 6, 9, 9, 6),
        (27, 18, None, 9, 10),
    ]


def test_monthly_series_is_complete_when_dst_skips_midnight(spark, configure):
    configure({"spark.sql.session.timeZone": "America/Asuncion"})
    ledger_df = make_df(
        spark,
        schemas.LEDGER_ENTRIES,
        [entry(1, "2023-10-01", -5), entry(2, "2024-01-31", -7)],
    )
    assert [
        y for _, y in values(series.compute_monthly_expenses(ledger_df), "ds", "y")
    ] == [-5, -5, -5, -7]


@pytest.mark.parametrize(
    "name",
    [
        "zero",
        "one month",
        "two months",
        "constant",
        "straight",
        "wave and events",
        "bend",
    ],
)
def test_extrapolates_noise_free_series(fitted, name):
    fitted_pdf = fitted[name]
    assert (
        np.abs(fitted_pdf.yhat - fitted_pdf.actual).max()
        <= 0.01 * np.abs(fitted_pdf.y).max()
    )
    assert (fitted_pdf.yhat_lower <= fitted_pdf.yhat).all() and (
        fitted_pdf.yhat <= fitted_pdf.yhat_upper
    ).all()


def test_recovers_trend_seasonality_and_event_effects(fitted):
    fitted_pdf = fitted["wave and events"]
    assert np.allclose(fitted_pdf.trend, -500, atol=1)
    assert np.allclose(fitted_pdf.seasonal, 60 * np.sin(MONTHS * np.pi / 6), atol=1)
    assert np.allclose(fitted_pdf.event_effect[fitted_pdf.is_event], -200, atol=1)
    assert (fitted_pdf.event_effect[~fitted_pdf.is_event] == 0).all()
    assert list(fitted_pdf.seasonal[:12]) == list(fitted_pdf.seasonal[12:24])
    assert (fitted["short wave"].seasonal == 0).all()


def test_higher_flexibility_allows_larger_slope_changes(spark):
    noisy_df = make_series_df(
        spark,
        {"bend": SYNTHETIC_SERIES["bend"] + np.random.default_rng(1).normal(0, 60, 39)},
    )
    fits = (
        fit_changepoints(noisy_df, ["name"], flexibility=flexibility)
        for flexibility in (0.05, 0.6)
    )
    low_flex_trend, high_flex_trend = (
        fit.orderBy("ds").toPandas().trend for fit in fits
    )
    assert np.ptp(np.diff(high_flex_trend)) > 2 * np.ptp(np.diff(low_flex_trend))
    assert np.allclose(np.diff(high_flex_trend[-4:], 2), 0)


def test_fit_is_independent_of_other_series_and_holdout_values(spark, fitted):
    single_series_df = make_series_df(
        spark, {"wave and events": SYNTHETIC_SERIES["wave and events"]}
    ).repartition(5)
    perturbed_df = single_series_df.select(
        "name", "ds", F.coalesce("y", F.lit(1e6)).alias("y")
    )
    calendar_df = make_df(
        spark,
        schemas.EVENT_CALENDAR,
        [("event", month(month_index), 0, 0) for month_index in EVENT_MONTHS],
    )
    backtest_pdf = (
        forecasting.backtest(perturbed_df, ["name"], calendar_df, fit_changepoints)
        .orderBy("ds")
        .toPandas()
    )
    assert list(backtest_pdf.yhat) == list(fitted["wave and events"].yhat)
    assert set(backtest_pdf.train_months) == {36} and np.allclose(
        backtest_pdf.mae, np.abs(1e6 - backtest_pdf.yhat[-3:]).mean()
    )


def test_forecast_intervals_are_calibrated_and_saved(
    spark, large_sample_dir, actuals, folder
):
    forecast_df = jobs.forecast_categories(Tables(spark, large_sample_dir), folder)
    series_stats_pdf = (
        actuals.groupby(SERIES_KEYS).y.agg(months="size", level="mean").reset_index()
    )
    in_sample_pdf = (
        forecast_df.toPandas()
        .merge(actuals, on=POINT_KEYS)
        .merge(series_stats_pdf, on=SERIES_KEYS)
        .query("months >= 24")
    )
    assert len(in_sample_pdf) >= 200 and not in_sample_pdf.is_future.any()
    assert (
        0.70
        <= in_sample_pdf.y.between(
            in_sample_pdf.yhat_lower, in_sample_pdf.yhat_upper
        ).mean()
        <= 0.95
    )
    assert (in_sample_pdf.y - in_sample_pdf.yhat).abs().median() < (
        in_sample_pdf.y - in_sample_pdf.level
    ).abs().median()

    documents_df = Outputs(spark, folder).read_json(
        "forecast_documents", schemas.FORECAST_DOCUMENT
    )
    saved_df = forecasting.parse_forecast_documents(documents_df)
    assert values(saved_df, *POINT_KEYS, *forecasting.PREDICTION_COLUMNS) == values(
        forecast_df, *POINT_KEYS, *forecasting.PREDICTION_COLUMNS
    )


def median_relative_error(
    backtest_pdf: pd.DataFrame,
    series_pdf: pd.DataFrame,
    keys: list[str],
    target_col: str,
) -> float:
    """Return the ratio of the model's median MAE to a training-mean baseline's, for series with 24+ training months."""
    train_means_pdf = (
        series_pdf[~series_pdf.is_test]
        .groupby(keys)[target_col]
        .mean()
        .rename("level")
        .reset_index()
    )
    eligible_pdf = backtest_pdf.query("train_months >= 24").merge(
        train_means_pdf, on=keys
    )
    errors_pdf = eligible_pdf.assign(
        naive=(eligible_pdf[target_col] - eligible_pdf.level).abs(),
        own=(eligible_pdf[target_col] - eligible_pdf.yhat).abs(),
    )
    metrics_pdf = errors_pdf.groupby(keys)[["naive", "own", "mae", "rmse"]].mean()
    assert (
        len(metrics_pdf) >= 300
        and np.isfinite(backtest_pdf.yhat).all()
        and (backtest_pdf.groupby(keys).size() == 3).all()
    )
    assert (
        np.allclose(metrics_pdf.mae, metrics_pdf.own)
        and (metrics_pdf.rmse >= metrics_pdf.mae).all()
    )
    return metrics_pdf.mae.median() / metrics_pdf.naive.median()


def test_category_backtest_accuracy(spark, large_sample_dir, actuals):
    backtest_pdf = forecasts.category_backtest(spark, large_sample_dir).toPandas()
    assert len(backtest_pdf) == 3 * (actuals.groupby(SERIES_KEYS).size() >= 4).sum()
    assert median_relative_error(backtest_pdf, actuals, SERIES_KEYS, "y") <= 1.2


def test_total_spend_backtest_accuracy(spark, large_sample_dir):
    prepared_pdf = run_sql(
        forecasts_sql.TOTAL_SERIES_PREPARED, large_sample_dir
    ).to_pandas()
    backtest_pdf = forecasts.total_spend_backtest(spark, large_sample_dir).toPandas()
    assert len(
        backtest_pdf.merge(
            prepared_pdf[prepared_pdf.is_test], on=["account_id", "ds", "y_smooth"]
        )
    ) == len(backtest_pdf)
    assert (
        median_relative_error(backtest_pdf, prepared_pdf, ["account_id"], "y_smooth")
        <= 1.0
    )


def test_forecast_queries_are_consistent(spark, odd_dir):
    forecast = (
        forecasts.category_forecast(spark, odd_dir)
        .toPandas()
        .set_index(POINT_KEYS)
        .yhat
    )
    components_pdf = (
        forecasts.forecast_components(spark, odd_dir).toPandas().set_index(POINT_KEYS)
    )
    mae_by_series = (
        forecasts.category_backtest(spark, odd_dir)
        .toPandas()
        .groupby(SERIES_KEYS)
        .mae.first()
    )
    tuning_pdf = forecasts.forecast_flexibility_choice(spark, odd_dir).toPandas()

    assert forecast.equals(components_pdf.yhat[forecast.index])
    assert np.allclose(
        components_pdf.yhat,
        components_pdf.trend + components_pdf.seasonal + components_pdf.event_effect,
    )
    assert set(tuning_pdf.flexibility) == {0.3, 0.6}
    for row in tuning_pdf.itertuples():
        assert row.mae_low == pytest.approx(
            mae_by_series[row.account_id, row.category], rel=1e-12
        )
        assert (row.flexibility == 0.6) == (row.mae_high < row.mae_low)
        assert (
            row.next_yhat == forecast[row.account_id, row.category, row.next_ds]
        ) == (row.flexibility == 0.3)


def test_total_spend_backtest_aligns_holdout_around_excluded_month(
    spark, tmp_path, folder
):
    rows = [
        entry(month_number, f"2025-{month_number:02d}-10", -100)
        for month_number in range(1, 9)
    ]
    ineligible_rows = [
        entry(9, "2025-01-01", -5, account=2),
        entry(10, None, -5),
        entry(11, "2025-09-01", 50),
    ]
    tables = write_tables(spark, tmp_path, ledger_entries=rows + ineligible_rows)
    holdout_rows = values(
        jobs.backtest_total_spend(tables, folder), "ds", "train_months", "yhat"
    )
    assert holdout_rows == [
        (date(2025, month_number, 1), 4, pytest.approx(-100))
        for month_number in (5, 7, 8)
    ]
    assert (
        spark.read.parquet(f"{folder}/total_spend_chart")
        .where("yhat_lower <= yhat_upper")
        .count()
        == 7
    )
