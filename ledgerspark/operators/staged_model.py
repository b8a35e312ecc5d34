"""A simple additive forecast model fitted in stages: linear trend, mean seasonal effect, then mean event effect.

It uses window aggregates over each series, so all series are fitted at once without leaving the JVM.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.defaults import MIN_SEASONAL_MONTHS
from ledgerspark.functions.dates import month_number

# Z-score for a two-sided 80% interval of a normal distribution.
INTERVAL_Z_SCORE = 1.2816


def fit_staged(frame: DataFrame, keys: Sequence[str], value: str = "y") -> DataFrame:
    """Fit each series on the months where ``value`` is not null, and predict all of its months.

    ``frame`` must contain ``ds`` and ``is_event``. Adds ``trend``, ``seasonal``, ``event_effect``, their sum ``yhat``,
    and the prediction interval ``yhat_lower`` to ``yhat_upper``. Event months are excluded from the trend and seasonal
    fits, except that the trend falls back to them when a series has no other observations.
    """
    series_window = Window.partitionBy(*keys)
    season_window = Window.partitionBy(*keys, "_season")
    y = F.col(value)
    x = F.col("_x")
    is_event = F.col("is_event")
    trend = F.col("trend")
    seasonal = F.col("seasonal")
    yhat = F.col("yhat")
    non_event_y = F.when(~is_event, y)

    features = frame.withColumns(
        {
            "_x": month_number(F.col("ds"))
            - month_number(F.min("ds").over(series_window)),
            "_season": F.month("ds"),
            "_months": F.count(y).over(series_window),
            "_line_y": F.when(
                F.count(non_event_y).over(series_window) > 0, non_event_y
            ).otherwise(y),
        }
    )
    slope = F.zeroifnull(F.regr_slope("_line_y", x).over(series_window))
    trend_expr = F.avg("_line_y").over(series_window) + slope * (
        x - F.regr_avgx("_line_y", x).over(series_window)
    )
    seasonal_expr = F.when(
        F.col("_months") >= MIN_SEASONAL_MONTHS,
        F.avg(non_event_y - trend).over(season_window),
    )
    event_expr = F.when(
        is_event, F.avg(F.when(is_event, y - trend - seasonal)).over(series_window)
    )
    fitted = (
        features.withColumn("trend", trend_expr)
        .withColumn("seasonal", F.zeroifnull(seasonal_expr))
        .withColumn("event_effect", F.zeroifnull(event_expr))
        .withColumn("yhat", trend + seasonal + F.col("event_effect"))
        .withColumn(
            "_margin",
            INTERVAL_Z_SCORE
            * F.zeroifnull(F.stddev_samp(y - yhat).over(series_window)),
        )
    )
    return fitted.select(
        *frame.columns,
        "trend",
        "seasonal",
        "event_effect",
        "yhat",
        (yhat - F.col("_margin")).alias("yhat_lower"),
        (yhat + F.col("_margin")).alias("yhat_upper"),
    )
