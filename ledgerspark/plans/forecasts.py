"""Jobs that forecast spending and evaluate the forecasts."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark import defaults, schemas
from ledgerspark.operators import calibration, forecasting, series
from ledgerspark.operators.changepoint_model import fit_changepoints
from ledgerspark.operators.forecasting import PREDICTION_COLUMNS, ForecastModel
from ledgerspark.operators.series import ACCOUNT_KEYS, ACCOUNT_CATEGORY_KEYS
from ledgerspark.operators.staged_model import fit_staged
from ledgerspark.sources.outputs import Outputs
from ledgerspark.sources.tables import Tables
from ledgerspark.sources.workspace import materialize

# A saved forecast contains the last two fitted months followed by the forecast horizon.
_SAVED_MONTHS = 2 + defaults.HORIZON_MONTHS


def write_category_matrix(tables: Tables, folder: str) -> DataFrame:
    """Write each account's net spend by month and category to the CSV dataset ``category_months``."""
    return _write_matrix(tables.ledger(), Outputs(tables.spark, folder))


def forecast_categories(
    tables: Tables,
    folder: str,
    categories: Sequence[str] = defaults.FORECAST_CATEGORIES,
    flexibility: float = defaults.CATEGORY_FLEXIBILITY,
) -> DataFrame:
    """Forecast spend per account and category three months ahead, with 80% prediction intervals.

    Writes ``category_months``, the ``forecasts`` table, and one JSON document per account in ``forecast_documents``.
    """
    outputs = Outputs(tables.spark, folder)
    monthly_totals = materialize(
        series.aggregate_by_month(tables.ledger()), "monthly-sums"
    )
    _write_matrix(monthly_totals, outputs)
    model_input = series.forecast_frame(monthly_totals, tables.events(), categories)
    fitted = fit_changepoints(
        model_input, ACCOUNT_CATEGORY_KEYS, flexibility=flexibility
    )
    latest = series.get_last_months(fitted, ACCOUNT_CATEGORY_KEYS, _SAVED_MONTHS)
    forecasts = outputs.write_table(
        "forecasts",
        latest.select(*ACCOUNT_CATEGORY_KEYS, "ds", "is_future", *PREDICTION_COLUMNS),
    )
    outputs.write_json("forecast_documents", forecasting.forecast_documents(forecasts))
    return forecasts


def exchange_staged_forecasts(
    tables: Tables,
    folder: str,
    categories: Sequence[str] = defaults.FORECAST_CATEGORIES,
) -> DataFrame:
    """Export the staged model's forecasts to ``staged_forecast_documents`` and read them back as rows."""
    fitted = fit_staged(
        series.forecast_frame(tables.ledger(), tables.events(), categories),
        ACCOUNT_CATEGORY_KEYS,
    )
    documents = forecasting.forecast_documents(
        series.get_last_months(fitted, ACCOUNT_CATEGORY_KEYS, _SAVED_MONTHS)
    )
    outputs = Outputs(tables.spark, folder)
    outputs.write_json("staged_forecast_documents", documents)
    return forecasting.parse_forecast_documents(
        outputs.read_json("staged_forecast_documents", schemas.FORECAST_DOCUMENT)
    )


def backtest_categories(
    tables: Tables, folder: str, flexibility: float = defaults.CATEGORY_FLEXIBILITY
) -> DataFrame:
    """Backtest every category series, holding out its last three months.

    Writes the held-out months to ``category_backtest`` and returns them. Per-series metrics go to ``category_accuracy``.
    """
    model = partial(fit_changepoints, flexibility=flexibility)
    results = forecasting.backtest(
        series.build_category_series(tables.ledger()),
        ACCOUNT_CATEGORY_KEYS,
        tables.events(),
        model,
    )
    outputs = Outputs(tables.spark, folder)
    held_out = outputs.write_table("category_backtest", results.filter("is_test"))
    outputs.write_csv(
        "category_accuracy",
        forecasting.summarize_accuracy(held_out, ACCOUNT_CATEGORY_KEYS),
    )
    return held_out


def backtest_total_spend(
    tables: Tables, folder: str, flexibility: float = defaults.TOTAL_FLEXIBILITY
) -> DataFrame:
    """Backtest each account's capped and smoothed expenses, holding out the last three months.

    Writes actuals, predictions and prediction intervals for all months to ``total_spend_chart``, and returns the
    held-out months.
    """
    model = partial(fit_changepoints, flexibility=flexibility)
    totals = series.prepare_total_series(tables.ledger())
    results = forecasting.backtest(
        totals, ACCOUNT_KEYS, tables.events(), model, "y_smooth"
    )
    return (
        Outputs(tables.spark, folder)
        .write_table("total_spend_chart", results)
        .filter("is_test")
    )


def calibrate_category_bands(
    tables: Tables, folder: str, flexibility: float = defaults.CATEGORY_FLEXIBILITY
) -> DataFrame:
    """Calibrate both models' 80% prediction intervals on past errors across all category series, then test and forecast.

    Writes ``category_calibrated_forecasts``, ``category_band_tests`` (the held-out months) and ``category_band_report``
    (each model's coverage and interval width before and after calibration). Returns the union of the first two.
    """
    monthly = series.build_category_series(
        materialize(series.aggregate_by_month(tables.ledger()), "monthly-sums")
    )
    models = {
        "bending": partial(fit_changepoints, flexibility=flexibility),
        "staged": fit_staged,
    }
    return _write_calibrated_forecasts(
        monthly,
        ACCOUNT_CATEGORY_KEYS,
        models,
        tables,
        Outputs(tables.spark, folder),
        "category",
    )


def calibrate_total_bands(
    tables: Tables, folder: str, flexibility: float = defaults.TOTAL_FLEXIBILITY
) -> DataFrame:
    """Calibrate and test 80% prediction intervals for each account's capped and smoothed expenses, then forecast.

    Writes the same outputs as ``calibrate_category_bands``, with the prefix ``total_spend_``.
    """
    totals = series.prepare_total_series(tables.ledger()).selectExpr(
        *ACCOUNT_KEYS, "ds", "y_smooth as y"
    )
    models = {"bending": partial(fit_changepoints, flexibility=flexibility)}
    return _write_calibrated_forecasts(
        totals,
        ACCOUNT_KEYS,
        models,
        tables,
        Outputs(tables.spark, folder),
        "total_spend",
    )


def _write_calibrated_forecasts(
    monthly: DataFrame,
    keys: Sequence[str],
    models: dict[str, ForecastModel],
    tables: Tables,
    outputs: Outputs,
    prefix: str,
) -> DataFrame:
    monthly = materialize(monthly, "series")
    forecasts_by_model = (
        calibration.rolling_forecasts(monthly, keys, tables.events(), model).withColumn(
            "model", F.lit(model_name)
        )
        for model_name, model in models.items()
    )
    forecasts = materialize(
        reduce(DataFrame.unionByName, forecasts_by_model), "rolling-forecasts"
    )
    calibrated = calibration.calibrate_intervals(forecasts)
    held_out = outputs.write_table(
        f"{prefix}_band_tests", calibrated.filter("not is_future")
    )
    outputs.write_csv(
        f"{prefix}_band_report", calibration.summarize_interval_coverage(held_out)
    )
    return held_out.union(
        outputs.write_table(
            f"{prefix}_calibrated_forecasts", calibrated.filter("is_future")
        )
    )


def _write_matrix(ledger: DataFrame, outputs: Outputs) -> DataFrame:
    matrix = series.build_category_matrix(ledger)
    outputs.write_csv("category_months", matrix)
    return outputs.read_csv("category_months", matrix.schema)
