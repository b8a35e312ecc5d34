"""Prediction intervals calibrated on a model's past errors using split conformal prediction.

Each series is backtested at several cutoffs, with the model forecasting the three months after each. Errors are scaled
by the variation of the series before the cutoff, which makes them comparable across series. An interval's half-width
is the multiple of that variation that covered 80% of the errors in its calibration group. Forecasts are grouped by
horizon, with event months kept separate because they are harder to predict. The method is model-agnostic and
distribution-free.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.defaults import HORIZON_MONTHS
from ledgerspark.operators.forecasting import ForecastModel
from ledgerspark.operators.series import attach_events, extend_series
from ledgerspark.session import estimate_task_count

INTERVAL_COVERAGE = 0.8

# Calibrate on a full year of errors so that every season is represented.
_CALIBRATION_MONTHS = 12
# Calibration groups with fewer samples than this fall back to the pooled errors of all groups.
_MIN_ERROR_SAMPLES = 50
# Floor on a series' variation, as a fraction of its mean absolute value. A floor of one cent also applies.
_MIN_RELATIVE_SCALE = 0.05
# Scaled errors are clamped to these bounds and rounded up to a power of the step to keep the histogram small.
_STEP, _SMALLEST, _LARGEST = 1.01, 1e-6, 1e20


def rolling_forecasts(
    series: DataFrame, keys: Sequence[str], calendar: DataFrame, model: ForecastModel
) -> DataFrame:
    """Forecast the three rows after each cutoff, fitting the model only on the rows before it.

    A cutoff is ``months_back`` rows before the end of a series: 0 for future months, 3 for the holdout, and up to a
    year earlier for calibration. Each forecast includes the actual ``y``, ``months_ahead``, the model's own interval
    as ``model_lower`` and ``model_upper``, and the ``size`` and ``variation`` of its training rows.
    ``series`` is read twice, so materialize it first if it is expensive to compute.
    """
    months_back = list(
        range(0, HORIZON_MONTHS + _CALIBRATION_MONTHS + 1, HORIZON_MONTHS)
    )
    # Rows are replicated per cutoff after this shuffle, so size the partitions for the exploded row count.
    series = series.repartition(
        estimate_task_count(series.sparkSession, series.count() * len(months_back)),
        *keys,
    )
    newest_first = Window.partitionBy(*keys).orderBy(F.desc("ds"))
    series_window = newest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    months = attach_events(
        extend_series(series.filter("y is not null"), keys), calendar
    ).select(
        *keys,
        "ds",
        "y",
        "is_event",
        (F.row_number().over(newest_first) - HORIZON_MONTHS).alias("from_end"),
        (F.count("*").over(series_window) - HORIZON_MONTHS).alias("length"),
    )
    cutoffs = F.explode(F.lit(months_back))
    folds = (
        months.withColumn("months_back", cutoffs)
        .filter("length > months_back")
        .selectExpr(
            "* except (from_end, length)",
            "months_back - from_end + 1 as months_ahead",
            "if(from_end > months_back, y, null) as seen",
        )
    )
    fold_keys = [*keys, "months_back"]
    folds = folds.filter(F.col("months_ahead") <= HORIZON_MONTHS)

    # Compute these windows first: running them after a Python model would reshuffle all the training rows.
    fold_window = Window.partitionBy(fold_keys)
    y_train = F.col("seen")
    centred = folds.withColumns(
        {
            "size": F.avg(F.abs(y_train)).over(fold_window),
            "offset": y_train - F.avg(y_train).over(fold_window),
        }
    )
    variation = F.greatest(
        F.avg(F.abs("offset")).over(fold_window),
        _MIN_RELATIVE_SCALE * F.col("size"),
        F.lit(0.01),
    )
    forecasts = model(
        centred.withColumn("variation", variation).drop("offset"), fold_keys, "seen"
    ).filter("months_ahead > 0")
    prediction_cols = ["yhat", "yhat_lower as model_lower", "yhat_upper as model_upper"]
    return forecasts.selectExpr(
        *fold_keys,
        "ds",
        "months_ahead",
        "is_event",
        "y",
        *prediction_cols,
        "size",
        "variation",
    )


def calibrate_intervals(
    forecasts: DataFrame, coverage: float = INTERVAL_COVERAGE
) -> DataFrame:
    """Return the future and holdout rows of ``rolling_forecasts`` with calibrated ``yhat_lower`` and ``yhat_upper``.

    ``forecasts`` is read twice and must have a ``model`` column; each model is calibrated separately. Intervals are
    calibrated on the year before their cutoff, so holdout values never leak into holdout intervals. Series with an
    all-zero history contribute no errors. If there are too few errors to guarantee the target coverage, the model's
    own interval is kept.
    """
    targets = forecasts.filter(F.col("months_back") <= HORIZON_MONTHS).withColumn(
        "is_future", F.expr("months_back = 0")
    )
    # Small enough to broadcast: two rows per model, each with at most seven calibration groups.
    with_quantiles = targets.join(
        F.broadcast(_compute_conformal_quantiles(forecasts, coverage)),
        ["model", "is_future"],
        "left",
    )
    multiplier = F.coalesce(
        *(
            F.try_element_at("multiples", key)
            for key in (_calibration_group_key(), F.lit("all"))
        )
    )
    yhat = F.col("yhat")
    margin = multiplier * F.col("variation")
    return with_quantiles.withColumns(
        {
            "yhat_lower": F.coalesce(yhat - margin, "model_lower"),
            "yhat_upper": F.coalesce(yhat + margin, "model_upper"),
        }
    ).drop("multiples", "months_back")


def summarize_interval_coverage(calibrated: DataFrame) -> DataFrame:
    """Return the holdout coverage and mean interval width per model, before and after calibration."""
    intervals = {
        "before": ("model_lower", "model_upper"),
        "after": ("yhat_lower", "yhat_upper"),
    }
    metrics = [
        F.expr(metric)
        for stage, (lower, upper) in intervals.items()
        for metric in (
            f"avg(int(y between {lower} and {upper})) as coverage_{stage}",
            f"avg({upper} - {lower}) width_{stage}",
        )
    ]
    return (
        calibrated.filter("not is_future")
        .groupBy("model")
        .agg(F.count("*").alias("held_out_months"), *metrics)
    )


def _calibration_group_key() -> Column:
    return F.concat_ws(" ", "months_ahead", "is_event")


def _compute_conformal_quantiles(forecasts: DataFrame, coverage: float) -> DataFrame:
    """Build a map from calibration group to conformal quantile for each model and period (future or holdout)."""
    samples = forecasts.filter("size > 0").withColumn(
        "is_future", F.explode(F.lit([True, False]))
    )
    months_before_cutoff = F.expr(f"months_back - if(is_future, 0, {HORIZON_MONTHS})")
    log_bucket = F.expr(
        f"ceil(log({_STEP}, least(greatest(abs(y - yhat) / variation, {_SMALLEST}), {_LARGEST})))"
    )
    errors = samples.filter(
        months_before_cutoff.between(1, _CALIBRATION_MONTHS)
    ).withColumn("kind", F.explode(F.array(_calibration_group_key(), F.lit("all"))))
    group_keys = ["model", "is_future", "kind"]
    histogram = errors.groupBy(*group_keys, log_bucket.alias("power")).count()
    group_window = Window.partitionBy(group_keys)
    totals = {
        "so_far": F.sum("count").over(group_window.orderBy("power")),
        "total": F.sum("count").over(group_window),
    }
    meets_coverage = f"so_far >= {coverage} * (total + 1) and (kind = 'all' or total >= {_MIN_ERROR_SAMPLES})"
    quantiles = (
        histogram.withColumns(totals)
        .filter(meets_coverage)
        .groupBy(group_keys)
        .agg(F.min("power").alias("power"))
    )
    entries = F.collect_list(F.struct("kind", F.pow(F.lit(_STEP), "power")))
    return quantiles.groupBy("model", "is_future").agg(
        F.map_from_entries(entries).alias("multiples")
    )
