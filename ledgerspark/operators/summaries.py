"""Spending summaries computed from all transactions: per category and month, per month, and over all months."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark import schemas
from ledgerspark.functions.dates import month_key, month_label
from ledgerspark.functions.money import overspend_percent, rounded_ratio
from ledgerspark.operators.anomalies import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    triggered_signals,
    score_by_date,
)
from ledgerspark.operators.common import with_month_and_cents
from ledgerspark.operators.features import plan_account_pages

_ADVICE_OVER_BUDGET = (
    "Spending went over budget in %s. Cut back on %s first, as it ran furthest over."
)
_ADVICE_WITHIN_BUDGET = (
    "Every category stayed within its budget, so keep to the current habits."
)


def score_and_summarize(
    ledger: DataFrame,
    budgets: DataFrame,
    summarize: Callable[[DataFrame], DataFrame],
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Score the ledger with ``score_by_date`` and apply ``summarize``, keeping task sizes bounded.

    ``summarize`` must not aggregate across accounts. Skewed accounts that are split into pages are processed
    separately, since even one would force all other accounts to be reshuffled into a fixed number of tasks. This way
    the others are aggregated in the partitions that score them, and only the skewed accounts' sums are shuffled.
    """
    splits = plan_account_pages(ledger).split(ledger)
    scored = (score_by_date(df, budgets, thresholds, pages) for df, pages in splits)
    return reduce(DataFrame.unionByName, map(summarize, scored))


def category_summaries(scored: DataFrame) -> DataFrame:
    """Return spend against budget, triggered signals and latest rolling statistics per account, month and category."""
    latest_stats = F.max_by(
        F.struct("rolling_mean", "rolling_std"), F.struct("txn_date", "seq")
    ).alias("latest")
    expenses = F.sum(F.least("cents", F.lit(0))).alias("expense_cents")
    totals = _aggregate_category_totals(scored, latest_stats, expenses)
    return totals.select("*", "latest.*", triggered_signals().alias("anomalies")).drop(
        "latest"
    )


def month_summaries(categories: DataFrame) -> DataFrame:
    """Nest ``category_summaries`` into one ``schemas.MONTH_SUMMARY`` per account and ``month_key``."""
    months = categories.groupBy("account_id", "month_start").agg(
        (F.sum("expense_cents") / 100).alias("total_spend"),
        F.sort_array(F.collect_list(F.struct(*schemas.SUMMARY_ENTRY_FIELDS))).alias(
            "categories"
        ),
    )
    over_budget_advice = F.format_string(
        _ADVICE_OVER_BUDGET, F.array_join("over_budget", ", "), "worst_category"
    )
    advice = F.when(F.col("worst_category").isNotNull(), over_budget_advice).otherwise(
        _ADVICE_WITHIN_BUDGET
    )
    return with_budget_status(months).select(
        "account_id",
        month_key(F.col("month_start")).alias("month_key"),
        month_label(F.col("month_start")).alias("month"),
        "total_spend",
        "categories",
        advice.alias("recommendations"),
    )


def with_budget_status(summaries: DataFrame) -> DataFrame:
    """Add each summary's ``over_budget`` category names, plus the worst category and its overspend percentage."""
    over_budget = F.filter(
        "categories", lambda entry: F.array_contains(entry.anomalies, "budget_anomaly")
    )
    worst_percent = F.array_max(F.col("_over.overspend_percent"))
    worst_entry = F.get(
        F.filter("_over", lambda entry: entry.overspend_percent == worst_percent), 0
    )
    return summaries.withColumn("_over", over_budget).select(
        *summaries.columns,
        F.col("_over.category").alias("over_budget"),
        worst_entry["category"].alias("worst_category"),
        worst_percent.alias("worst_overspend_percent"),
    )


def build_overall_summaries(flagged: DataFrame) -> DataFrame:
    """Aggregate scored rows or ``flag_groups`` output across all months, into one row per account and category."""
    largest_first = F.struct(-F.abs("cents"), "month_key")
    return (
        _aggregate_category_totals(flagged)
        .groupBy("account_id", "category")
        .agg(
            F.count("*").alias("active_months"),
            (F.sum("cents") / 100).alias("net_spend"),
            (F.sum("cents") / 100 / F.count("*")).alias("mean_monthly_spend"),
            F.count_if("budget_anomaly").alias("over_budget_months"),
            F.count_if(F.expr(" or ".join(schemas.SIGNAL_COLUMNS))).alias(
                "flagged_months"
            ),
            F.min_by("month_key", largest_first).alias("peak_month"),
            F.min_by("overspend_percent", largest_first).alias(
                "peak_overspend_percent"
            ),
        )
    )


def _aggregate_category_totals(flagged: DataFrame, *extra_aggs: Column) -> DataFrame:
    signals = (F.bool_or(signal).alias(signal) for signal in schemas.SIGNAL_COLUMNS)
    grouped = with_month_and_cents(flagged).groupBy(
        "account_id", "month_start", "category"
    )
    totals = grouped.agg(
        F.sum("cents").alias("cents"),
        F.max("budget").alias("budget"),
        *signals,
        *extra_aggs,
    )
    cents = F.col("cents")
    budget_cents = F.rint(F.col("budget") * 100)
    return totals.withColumns(
        {
            "month_key": month_key(F.col("month_start")),
            "monthly_spend": cents / 100,
            "overspend_percent": overspend_percent(cents, budget_cents, rounded_ratio),
        }
    )
