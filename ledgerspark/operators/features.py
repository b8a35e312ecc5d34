"""Monthly budget features and rolling statistics for each transaction, computed per account."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.defaults import ROLLING_WINDOW_ROWS, UNCATEGORIZED
from ledgerspark.functions.dates import month_label
from ledgerspark.functions.money import budget_utilization, rounded_ratio, to_cents
from ledgerspark.operators.common import filter_dated, with_month_and_cents
from ledgerspark.operators.pages import (
    WindowLags,
    Pages,
    WindowSum,
    apply_paged_windows,
    plan_pages,
)
from ledgerspark.operators.skew import lookup_join

DATE_ORDER = ("txn_date", "seq")
ARRIVAL_ORDER = ("seq",)

MONTH_KEYS = ("month_start",)
MONTH_CATEGORY_KEYS = ("month_start", "category")


def plan_account_pages(
    ledger: DataFrame, order_by: Sequence[str] = DATE_ORDER
) -> Pages:
    """Plan the scoring order of each account's dated rows and the page boundaries for the largest accounts."""
    return plan_pages(filter_dated(ledger), ["account_id"], order_by)


def uncategorized_count() -> Column:
    """Return 1 for an uncategorized row, otherwise 0."""
    return (F.col("category") == UNCATEGORIZED).cast("int")


def attach_budget(df: DataFrame, budgets: DataFrame) -> DataFrame:
    """Add ``budget`` and ``budget_cents`` for each row's category, defaulting to 0 if it has no budget."""
    budget_lookup = budgets.select(
        "category", to_cents(F.col("budget")).alias("budget_cents")
    )
    cents = F.zeroifnull("budget_cents")
    return lookup_join(df, budget_lookup, ["category"], "left").withColumns(
        {"budget_cents": cents, "budget": cents / 100}
    )


def add_features(
    ledger: DataFrame,
    budgets: DataFrame,
    pages: Pages | None = None,
    total: Literal["net", "expense"] = "net",
) -> DataFrame:
    """Return dated rows with ``schemas.FEATURE_COLUMNS``, rounded half-even to two decimals, and ``other_share``.

    ``pages`` comes from ``plan_account_pages`` and orders the running and rolling aggregates; the default is by date.
    ``total`` controls whether ``monthly_total_spend`` sums all amounts or only expenses. Monthly aggregates cover the
    whole calendar month, including later rows. ``other_share`` is the unrounded ``other_ratio``.
    """
    if total not in ("net", "expense"):
        raise ValueError(f"total must be 'net' or 'expense', not {total!r}")
    cents = F.col("cents")
    lags = WindowLags("cents", ROLLING_WINDOW_ROWS - 1, by=("category",))
    sums = [
        WindowSum("running_cents", cents, MONTH_CATEGORY_KEYS, running=True),
        WindowSum("category_cents", cents, MONTH_CATEGORY_KEYS),
        WindowSum(
            "month_cents",
            cents if total == "net" else F.least(cents, F.lit(0)),
            MONTH_KEYS,
        ),
        WindowSum("month_rows", F.lit(1), MONTH_KEYS),
        WindowSum("month_others", uncategorized_count(), MONTH_KEYS),
    ]
    windowed = apply_paged_windows(
        with_month_and_cents(ledger), pages or plan_account_pages(ledger), sums, lags
    )
    with_stats = _add_sample_statistics(
        attach_budget(windowed, budgets), ["cents", *lags.names]
    )
    uncategorized_rows = F.col("month_others")
    month_rows = F.col("month_rows")
    return with_stats.withColumn("merchant_clean", F.trim("merchant_clean")).select(
        *ledger.columns,
        month_label(F.col("month_start")).alias("month_label"),
        (F.col("running_cents") / 100).alias("cumulative_category_spend"),
        (F.col("category_cents") / 100).alias("monthly_spend_category"),
        "budget",
        budget_utilization(F.col("category_cents"), F.col("budget_cents")).alias(
            "budget_utilization"
        ),
        (F.col("month_cents") / 100).alias("monthly_total_spend"),
        rounded_ratio(uncategorized_rows, month_rows).alias("other_ratio"),
        F.col("sample_mean").alias("rolling_mean"),
        F.col("sample_std").alias("rolling_std"),
        "z_score",
        (uncategorized_rows / month_rows).alias("other_share"),
    )


def add_prior_statistics(
    ledger: DataFrame, window_size: int = ROLLING_WINDOW_ROWS
) -> DataFrame:
    """Compare each dated row with a trailing window in its category, excluding the current row.

    Adds ``prior_rows``, ``prior_mean``, ``prior_std`` and ``z_score``; the last three are null without prior rows.
    """
    lags = WindowLags("cents", window_size, by=("category",))
    windowed = apply_paged_windows(
        with_month_and_cents(ledger), plan_account_pages(ledger), lags=lags
    )
    return _add_sample_statistics(windowed, lags.names).select(
        *ledger.columns,
        F.col("sample_rows").alias("prior_rows"),
        F.col("sample_mean").alias("prior_mean"),
        F.col("sample_std").alias("prior_std"),
        "z_score",
    )


def find_budget_breaches(ledger: DataFrame, budgets: DataFrame) -> DataFrame:
    """Return the first transaction whose running total exceeds the budget, per account, month and category."""
    cents = F.col("cents")
    sums = [
        WindowSum("running_cents", cents, MONTH_CATEGORY_KEYS, running=True),
        WindowSum("running_rows", F.lit(1), MONTH_CATEGORY_KEYS, running=True),
    ]
    running_totals = attach_budget(
        apply_paged_windows(
            with_month_and_cents(ledger), plan_account_pages(ledger), sums
        ),
        budgets,
    )
    breach_row_number = F.expr(
        "if(abs(running_cents) > budget_cents, running_rows, null)"
    )
    first_breaches = running_totals.groupBy("account_id", *MONTH_CATEGORY_KEYS).agg(
        F.min_by("seq", breach_row_number).alias("seq"),
        F.min_by("txn_date", breach_row_number).alias("breach_date"),
        (F.min_by("running_cents", breach_row_number) / 100).alias("running_spend"),
        F.max("budget").alias("budget"),
        (F.count("*") - F.min(breach_row_number)).alias("rows_after"),
        (F.sum(cents) / 100).alias("month_spend"),
    )
    return first_breaches.filter("seq is not null")


def _add_sample_statistics(df: DataFrame, sample_cols: Sequence[str]) -> DataFrame:
    """Add the sample size, rounded mean and standard deviation, and the ``z_score`` of ``cents`` against them.

    ``sample_cols`` hold amounts in cents; trailing columns may be null. The standard deviation is computed from
    offsets to the first column to avoid catastrophic cancellation on large, similar amounts.
    """
    offsets = [f"_offset{i}" for i in range(1, len(sample_cols))]
    count_sql = " + ".join(f"int({name} is not null)" for name in sample_cols)
    sum_sql = " + ".join(offsets)
    sum_squares_sql = " + ".join(f"pow({offset}, 2)" for offset in offsets)
    stats_in_cents = (
        df.selectExpr(
            "*",
            f"{count_sql} as sample_rows",
            *(
                f"coalesce({name} - {sample_cols[0]}, 0) as {offset}"
                for name, offset in zip(sample_cols[1:], offsets)
            ),
        )
        .selectExpr(
            "*",
            f"{sum_sql} as _total",
            "greatest(sample_rows * (sample_rows - 1), 1) as _pairs",
        )
        .selectExpr(
            "*",
            f"rint({sample_cols[0]} + _total / greatest(sample_rows, 1)) as _mean",
            f"if(sample_rows > 0, sqrt((sample_rows * ({sum_squares_sql}) - pow(_total, 2)) / _pairs), null) as _root",
        )
        .selectExpr("*", f"{_rounded_stddev_sql(offsets)} as _std")
    )
    return stats_in_cents.select(
        *df.columns,
        "sample_rows",
        F.expr("_mean / 100 + 0d as sample_mean"),
        F.expr("_std / 100 as sample_std"),
        rounded_ratio(F.expr("cents - _mean"), F.expr("if(_std = 0, 100, _std)")).alias(
            "z_score"
        ),
    )


def _rounded_stddev_sql(offsets: Sequence[str]) -> str:
    """Build SQL that rounds the standard deviation ``_root`` half-even to whole cents.

    Floating point is accurate enough up to a million cents. Above that, exact integer arithmetic determines which
    side of the half-cent midpoint the value falls on.
    """
    decimal_offsets = f"cast(array({', '.join(offsets)}) as array<decimal(19)>)"
    sum_squares = f"aggregate({decimal_offsets}, cast(0 as decimal(38)), (total, x) -> total + x * x)"
    variance_numerator = (
        f"sample_rows * {sum_squares} - cast(_total as decimal(19)) * _total"
    )
    twice_midpoint = "(2 * floor(_root) + 1)"
    direction = f"signum(4 * ({variance_numerator}) - cast({twice_midpoint} as decimal(19)) * {twice_midpoint} * _pairs)"
    return f"rint(if(_root > 1e6 and _root < 1e15, floor(_root) + 0.5d + {direction} / 4, _root))"
