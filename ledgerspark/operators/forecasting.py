"""Backtesting, tuning and output transformations for the forecast models."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark import defaults
from ledgerspark.operators.changepoint_model import fit_changepoints
from ledgerspark.operators.features import attach_budget
from ledgerspark.operators.series import (
    ACCOUNT_CATEGORY_KEYS,
    attach_events,
    extend_series,
    mark_holdout,
)

# A model takes a DataFrame, the series keys and the target column, like ``fit_staged`` and ``fit_changepoints``.
ForecastModel = Callable[[DataFrame, Sequence[str], str], DataFrame]

PREDICTION_COLUMNS = ["yhat", "yhat_lower", "yhat_upper"]


def backtest(
    series: DataFrame,
    keys: Sequence[str],
    calendar: DataFrame,
    model: ForecastModel,
    value: str = "y",
) -> DataFrame:
    """Hold out the last three rows of each series, fit on the rest and predict every month.

    Each row also gets ``is_test``, ``train_months``, and the series' holdout ``mae`` and ``rmse``.
    Predictions are matched to actuals by month. Series with no training data are dropped.
    """
    with_holdout = mark_holdout(series, keys).filter("train_months > 0")
    model_input = attach_events(with_holdout, calendar).withColumn(
        "_seen", F.when(~F.col("is_test"), F.col(value))
    )
    error = F.when(F.col("is_test"), F.col(value) - F.col("yhat"))
    series_window = Window.partitionBy(*keys)
    mae = F.avg(F.abs(error)).over(series_window)
    # Floating-point rounding must not push RMSE below MAE when all errors are equal.
    rmse = F.greatest(F.sqrt(F.avg(error * error).over(series_window)), mae)
    return (
        model(model_input, keys, "_seen")
        .withColumns({"mae": mae, "rmse": rmse})
        .drop("_seen")
    )


def summarize_accuracy(backtest_results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row of backtest error metrics per series."""
    return backtest_results.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in ("train_months", "mae", "rmse"))
    )


def tune_flexibility(
    series: DataFrame,
    keys: Sequence[str],
    calendar: DataFrame,
    low: float = defaults.CATEGORY_FLEXIBILITY,
    high: float = defaults.TOTAL_FLEXIBILITY,
) -> DataFrame:
    """Forecast each series' next month using the flexibility with the lower backtest MAE; ties go to ``low``.

    All four fits per series (each flexibility, with and without the holdout months) run in a single pass.
    """
    holdout_and_future_months = 2 * defaults.HORIZON_MONTHS
    model_input = attach_events(
        mark_holdout(extend_series(series, keys), keys, holdout_and_future_months),
        calendar,
    )
    variants = (
        model_input.filter("train_months > 0")
        .withColumn("flexibility", F.explode(F.lit([float(low), float(high)])))
        .withColumn("is_backtest", F.explode(F.lit([True, False])))
        .filter("not (is_backtest and is_future)")
        .withColumn("seen", F.expr("if(is_backtest and is_test, null, y)"))
    )
    fitted = fit_changepoints(
        variants, [*keys, "flexibility", "is_backtest"], "seen", F.col("flexibility")
    )

    is_low = F.col("flexibility") == low
    is_next_month = F.col("months_ahead") == 1
    abs_error = F.expr("if(is_backtest and is_test, abs(y - yhat), null)")
    results = fitted.groupBy(*keys).agg(
        F.max("train_months").alias("train_months"),
        F.avg(F.when(is_low, abs_error)).alias("mae_low"),
        F.avg(F.when(~is_low, abs_error)).alias("mae_high"),
        F.max(F.when(is_next_month, F.col("ds"))).alias("next_ds"),
        F.max(F.when(is_next_month & is_low, F.col("yhat"))).alias("_next_low"),
        F.max(F.when(is_next_month & ~is_low, F.col("yhat"))).alias("_next_high"),
    )
    is_high_better = F.col("mae_high") < F.col("mae_low")
    return results.withColumns(
        {
            "flexibility": F.when(is_high_better, high).otherwise(low),
            "next_yhat": F.when(is_high_better, F.col("_next_high")).otherwise(
                F.col("_next_low")
            ),
        }
    ).drop("_next_low", "_next_high")


def project_budget_overruns(forecast: DataFrame, budgets: DataFrame) -> DataFrame:
    """Compute expected and worst-case overruns per category and future month. Net credits count by absolute value."""
    return attach_budget(forecast.filter("is_future"), budgets).withColumns(
        {
            "expected_utilization": F.expr("abs(yhat) / if(budget = 0, 1, budget)"),
            "expected_overrun": F.expr("greatest(abs(yhat) - budget, 0)"),
            "worst_overrun": F.expr(
                "greatest(abs(yhat_lower) - budget, abs(yhat_upper) - budget, 0)"
            ),
        }
    )


def forecast_documents(forecast: DataFrame) -> DataFrame:
    """Return one row per account, with a ``forecasts`` map from category to its records sorted by month."""
    records = F.sort_array(F.collect_list(F.struct("ds", *PREDICTION_COLUMNS))).alias(
        "records"
    )
    category_forecasts = forecast.groupBy(ACCOUNT_CATEGORY_KEYS).agg(records)
    records_by_category = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("category", "records")))
    )
    return category_forecasts.groupBy("account_id").agg(
        records_by_category.alias("forecasts")
    )


def parse_forecast_documents(documents: DataFrame) -> DataFrame:
    """Flatten ``forecast_documents`` output with any categories into rows with a 1-based ``record_no``."""
    category_forecasts = documents.select(
        "account_id", F.explode("forecasts").alias("category", "records")
    )
    records = category_forecasts.select(
        *ACCOUNT_CATEGORY_KEYS, F.posexplode("records").alias("place", "record")
    )
    return records.select(
        *ACCOUNT_CATEGORY_KEYS, (F.col("place") + 1).alias("record_no"), "record.*"
    )
