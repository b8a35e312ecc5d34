"""Monthly spending time series in long format: series key, month ``ds`` and value ``y``.

The ledger is aggregated by month first. Each series then has one row per calendar month regardless of account size,
so window partitions and arrays stay small.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerspark import defaults
from ledgerspark.functions.dates import month_number, month_start
from ledgerspark.functions.money import sum_amounts
from ledgerspark.functions.text import null_to_empty
from ledgerspark.operators.common import filter_dated, top_n_per_group
from ledgerspark.operators.skew import lookup_join

ACCOUNT_KEYS = ["account_id"]
ACCOUNT_CATEGORY_KEYS = ["account_id", "category"]

# Columns of the month-by-category matrix.
MATRIX_CATEGORIES = tuple(sorted(category for category, _ in defaults.BUDGETS))


def aggregate_by_month(ledger: DataFrame) -> DataFrame:
    """Aggregate the ledger by account, month and category. The result yields the same matrix and category series."""
    grouped = filter_dated(ledger).groupBy(
        *ACCOUNT_CATEGORY_KEYS, month_start(F.col("txn_date")).alias("txn_date")
    )
    return grouped.agg(F.sum("amount").alias("amount"))


def compute_monthly_expenses(ledger: DataFrame) -> DataFrame:
    """Sum expenses per account and month. Months without expenses are forward-filled and marked ``is_filled``."""
    expenses = filter_dated(ledger).filter("amount < 0")
    totals = expenses.groupBy("account_id", _month()).agg(
        sum_amounts(F.col("amount")).alias("y")
    )
    return _forward_fill_months(totals, ACCOUNT_KEYS).select(
        "account_id", "ds", "y", "is_filled"
    )


def build_category_matrix(
    ledger: DataFrame, categories: Sequence[str] = MATRIX_CATEGORIES
) -> DataFrame:
    """Pivot net spend per account and month into one lowercase column per category, zero-filling missing months.

    Categories not in ``categories`` are summed in ``unlisted``.
    """
    category = F.col("category")
    conditions = {name.lower(): category == name for name in categories} | {
        "unlisted": ~category.isin(*categories)
    }
    agg_exprs = (
        sum_amounts(F.when(condition, F.col("amount"))).alias(name)
        for name, condition in conditions.items()
    )
    months = _forward_fill_months(
        filter_dated(ledger).groupBy("account_id", _month()).agg(*agg_exprs),
        ACCOUNT_KEYS,
    )
    return months.select(
        "account_id",
        F.col("ds").alias("month_start"),
        *map(_zero_if_filled, conditions),
    )


def build_category_series(
    ledger: DataFrame, categories: Sequence[str] | None = None
) -> DataFrame:
    """Sum net spend per account, category and month, zero-filling each series over the account's full date range."""
    totals = (
        filter_dated(ledger)
        .groupBy(*ACCOUNT_CATEGORY_KEYS, _month())
        .agg(sum_amounts(F.col("amount")).alias("y"))
    )
    window = Window.partitionBy(ACCOUNT_KEYS)
    with_bounds = totals.withColumns(
        {"first": F.min("month").over(window), "last": F.max("month").over(window)}
    )
    if categories is not None:
        with_bounds = with_bounds.filter(F.col("category").isin(*categories))
    filled = _forward_fill_months(with_bounds, ACCOUNT_CATEGORY_KEYS, "first", "last")
    return filled.select(*ACCOUNT_CATEGORY_KEYS, "ds", _zero_if_filled("y"))


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip the value to the given bounds, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def rolling_median(value_col: str, keys: Sequence[str], width: int) -> Column:
    """Return the centred rolling median over ``width`` rows, or null if any value in the window is missing.

    An even-sized window includes one more preceding row than following rows.
    """
    window = _series_window(keys).rowsBetween(-(width // 2), (width - 1) // 2)
    values = F.sort_array(F.collect_list(value_col).over(window))
    return F.when(
        F.count(value_col).over(window) == width,
        (values[(width - 1) // 2] + values[width // 2]) / 2,
    )


def backfill_then_forward_fill(value_col: str, keys: Sequence[str]) -> Column:
    """Fill nulls with the next non-null value in the series, falling back to the previous one."""
    preceding = _series_window(keys).rowsBetween(Window.unboundedPreceding, 0)
    following = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("ds"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.coalesce(
        F.last(value_col, ignorenulls=True).over(following),
        F.last(value_col, ignorenulls=True).over(preceding),
    )


def mark_holdout(
    series: DataFrame, keys: Sequence[str], test_months: int = defaults.HORIZON_MONTHS
) -> DataFrame:
    """Mark the last ``test_months`` rows of each series as ``is_test``, and count the rest in ``train_months``."""
    window = _series_window(keys)
    series_length = F.count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    train_months = F.greatest(series_length - test_months, F.lit(0)).cast("int")
    return series.withColumns(
        {
            "is_test": F.row_number().over(window) > train_months,
            "train_months": train_months,
        }
    )


def get_last_months(
    series: DataFrame, keys: Sequence[str], num_months: int
) -> DataFrame:
    """Return the last ``num_months`` rows of each series."""
    return top_n_per_group(series, keys, [F.desc("ds")], num_months, "_from_end").drop(
        "_from_end"
    )


def prepare_total_series(
    ledger: DataFrame,
    spend_range: tuple[float, float] = defaults.TOTAL_SPEND_RANGE,
    excluded_months: Sequence[date] = defaults.EXCLUDED_MONTHS,
) -> DataFrame:
    """Prepare monthly expenses for forecasting: clip (``y_clean``), drop excluded months and smooth (``y_smooth``)."""
    clipped = compute_monthly_expenses(ledger).select(
        "account_id", "ds", "y", clip(F.col("y"), *spend_range).alias("y_clean")
    )
    filtered = clipped.filter(~F.col("ds").isin(*excluded_months))
    smoothed = filtered.withColumn(
        "y_smooth", rolling_median("y_clean", ACCOUNT_KEYS, 3)
    )
    return mark_holdout(
        smoothed.withColumn(
            "y_smooth", backfill_then_forward_fill("y_smooth", ACCOUNT_KEYS)
        ),
        ACCOUNT_KEYS,
    )


def extend_series(
    series: DataFrame, keys: Sequence[str], horizon: int = defaults.HORIZON_MONTHS
) -> DataFrame:
    """Append ``horizon`` future months to each series, with ``is_future`` true and ``y`` null."""
    extra_months = F.when(
        F.lead("ds").over(_series_window(keys)).isNull(), horizon
    ).otherwise(0)
    exploded = series.withColumn("_extra", extra_months).withColumn(
        "months_ahead", F.explode(F.sequence(F.lit(0), "_extra"))
    )
    is_future = F.col("months_ahead") > 0
    return exploded.select(
        *keys,
        F.add_months("ds", "months_ahead").alias("ds"),
        F.when(~is_future, F.col("y")).alias("y"),
        is_future.alias("is_future"),
        "months_ahead",
    )


def attach_events(series: DataFrame, calendar: DataFrame) -> DataFrame:
    """Set ``is_event`` for months whose first day is in an event window, and list those events in ``event_names``."""
    first_month = F.date_add(F.last_day(F.date_add("ds", F.col("lower_window") - 1)), 1)
    last_month = month_start(F.date_add("ds", "upper_window"))
    event_ranges = calendar.select(
        "holiday", first_month.alias("_from"), last_month.alias("_to")
    )
    event_months = _explode_month_range(event_ranges.filter("_from <= _to"))
    names = event_months.groupBy("ds").agg(
        F.array_join(F.sort_array(F.collect_set("holiday")), ",").alias("event_names")
    )
    return lookup_join(series, names, ["ds"], "left").withColumns(
        {
            "is_event": F.col("event_names").isNotNull(),
            "event_names": null_to_empty(F.col("event_names")),
        }
    )


def forecast_frame(
    ledger: DataFrame, calendar: DataFrame, categories: Sequence[str] | None = None
) -> DataFrame:
    """Build the forecast model input: category series with future months and event features."""
    return attach_events(
        extend_series(build_category_series(ledger, categories), ACCOUNT_CATEGORY_KEYS),
        calendar,
    )


def _month() -> Column:
    return month_start(F.col("txn_date")).alias("month")


def _series_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("ds")


def _zero_if_filled(name: str) -> Column:
    return F.coalesce(
        F.when(~F.col("is_filled"), F.col(f"`{name}`")), F.lit(0.0)
    ).alias(name)


def _forward_fill_months(
    df: DataFrame, keys: Sequence[str], start_col: str = "month", end_col: str = "month"
) -> DataFrame:
    """Forward-fill missing months without a join, producing one row per month ``ds``. Added rows are ``is_filled``.

    The first and last rows of each series are also extended to the months in ``start_col`` and ``end_col``.
    """
    window = Window.partitionBy(*keys).orderBy("month")
    month_ranges = df.withColumns(
        {
            "_from": F.when(
                F.lag("month").over(window).isNull(), F.col(start_col)
            ).otherwise(F.col("month")),
            "_to": F.coalesce(
                F.add_months(F.lead("month").over(window), -1), F.col(end_col)
            ),
        }
    )
    return _explode_month_range(month_ranges).withColumn(
        "is_filled", F.col("ds") != F.col("month")
    )


def _explode_month_range(df: DataFrame) -> DataFrame:
    """Explode each row into one row per month ``ds`` from ``_from`` to ``_to``, inclusive.

    Uses integer month offsets, because a date sequence drops an element when a time zone transition skips midnight.
    """
    offsets = F.sequence(
        F.lit(0), month_number(F.col("_to")) - month_number(F.col("_from"))
    )
    exploded = df.withColumn("_step", F.explode(offsets))
    return exploded.withColumn("ds", F.add_months("_from", "_step")).drop(
        "_from", "_to", "_step"
    )
