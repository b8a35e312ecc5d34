"""Queries that build monthly time series, forecast them and evaluate the forecasts."""

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.defaults import FORECAST_CATEGORIES
from ledgerspark.operators import forecasting, series
from ledgerspark.operators.changepoint_model import fit_changepoints
from ledgerspark.operators.forecasting import PREDICTION_COLUMNS
from ledgerspark.operators.series import ACCOUNT_CATEGORY_KEYS
from ledgerspark.operators.staged_model import fit_staged
from ledgerspark.plans import forecasts as jobs
from ledgerspark.queries.common import result, run_job
from ledgerspark.sources.tables import Tables

_POINT = [*ACCOUNT_CATEGORY_KEYS, "ds"]
_COMPONENTS = ["trend", "seasonal", "event_effect"]


def monthly_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly expense totals per account, forward-filling months without expenses."""
    return series.compute_monthly_expenses(Tables(spark, data_dir).ledger())


def category_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each account's net spend into a gap-filled month-by-category matrix."""
    return run_job(jobs.write_category_matrix, spark, data_dir)


def category_month_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gap-filled monthly series per account and category, with a rolling median and a holdout flag."""
    category_series = series.build_category_series(Tables(spark, data_dir).ledger())
    smoothed = category_series.withColumn(
        "y_smooth", series.rolling_median("y", ACCOUNT_CATEGORY_KEYS, 2)
    )
    return series.mark_holdout(smoothed, ACCOUNT_CATEGORY_KEYS).drop("train_months")


def total_series_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return smoothed monthly expense totals, with outliers capped and a known bad month excluded."""
    return series.prepare_total_series(Tables(spark, data_dir).ledger()).drop(
        "train_months"
    )


def forecast_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend each category series by three months and flag months with high-spend events."""
    return result(
        _frame(spark, data_dir), *_POINT, "y", "is_future", "is_event", "event_names"
    )


def forecast_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged model's forecast and its components for each category series."""
    fitted = fit_staged(_frame(spark, data_dir), ACCOUNT_CATEGORY_KEYS)
    return result(fitted, *_POINT, "is_future", *_COMPONENTS, *PREDICTION_COLUMNS)


def forecast_staged_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged model's error metrics for the last three months of each category series."""
    tables = Tables(spark, data_dir)
    category_series = series.build_category_series(tables.ledger())
    predictions = forecasting.backtest(
        category_series, ACCOUNT_CATEGORY_KEYS, tables.events(), fit_staged
    )
    return forecasting.summarize_accuracy(predictions, ACCOUNT_CATEGORY_KEYS)


def forecast_json_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the staged model's forecasts as one JSON document per account and read them back."""
    return run_job(jobs.exchange_staged_forecasts, spark, data_dir)


def forecast_budget_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project budget overruns per account and category for the next three months."""
    fitted = fit_staged(_frame(spark, data_dir), ACCOUNT_CATEGORY_KEYS)
    outlook = forecasting.project_budget_overruns(
        fitted, Tables(spark, data_dir).budgets()
    )
    overrun_columns = ["expected_utilization", "expected_overrun", "worst_overrun"]
    return result(outlook, *_POINT, "months_ahead", "yhat", "budget", *overrun_columns)


def category_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three-month changepoint forecasts with prediction intervals for Food, Grocery and Utility spend."""
    return run_job(jobs.forecast_categories, spark, data_dir)


def forecast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the changepoint forecasts for all months into piecewise trend, yearly seasonality and event effect."""
    fitted = fit_changepoints(
        _frame(spark, data_dir, FORECAST_CATEGORIES), ACCOUNT_CATEGORY_KEYS
    )
    return result(fitted, *_POINT, "is_future", "is_event", *_COMPONENTS, "yhat")


def category_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changepoint model's predictions and errors for the last three months of each category series."""
    holdout = run_job(jobs.backtest_categories, spark, data_dir)
    return result(holdout, *_POINT, "train_months", "y", "yhat", "mae", "rmse")


def total_spend_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the changepoint model on the last three months of each account's capped, smoothed total expenses."""
    holdout = run_job(jobs.backtest_total_spend, spark, data_dir)
    return result(
        holdout, "account_id", "ds", "train_months", "y_smooth", "yhat", "mae", "rmse"
    )


def forecast_band_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both models' holdout and future category forecasts, with intervals calibrated on past errors."""
    calibrated = run_job(jobs.calibrate_category_bands, spark, data_dir)
    return result(
        calibrated,
        *ACCOUNT_CATEGORY_KEYS,
        "model",
        "ds",
        "is_future",
        "y",
        *PREDICTION_COLUMNS
    )


def total_spend_band_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each account's smoothed expenses for holdout and future months, calibrating intervals on past errors."""
    calibrated = run_job(jobs.calibrate_total_bands, spark, data_dir)
    return result(calibrated, "account_id", "ds", "is_future", "y", *PREDICTION_COLUMNS)


def forecast_flexibility_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the trend flexibility with the lower backtest error per series and use it to forecast next month."""
    tables = Tables(spark, data_dir)
    category_series = series.build_category_series(tables.ledger(), FORECAST_CATEGORIES)
    tuned = forecasting.tune_flexibility(
        category_series, ACCOUNT_CATEGORY_KEYS, tables.events()
    )
    backtest_columns = ["train_months", "mae_low", "mae_high"]
    return result(
        tuned,
        *ACCOUNT_CATEGORY_KEYS,
        *backtest_columns,
        "flexibility",
        "next_ds",
        "next_yhat"
    )


def _frame(
    spark: SparkSession, data_dir: str, categories: tuple[str, ...] | None = None
) -> DataFrame:
    tables = Tables(spark, data_dir)
    return series.forecast_frame(tables.ledger(), tables.events(), categories)
