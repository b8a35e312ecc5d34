"""Ledger aggregations and samples. Window functions in this module run over aggregated rows only.

A ``flagged`` parameter accepts either scored rows or the output of ``anomalies.flag_groups``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.defaults import CYCLE_START_DAY
from ledgerspark.functions.dates import cycle_start, month_number, month_start
from ledgerspark.functions.money import to_cents, sum_amounts
from ledgerspark.operators.common import (
    filter_dated,
    top_n_per_group,
    transaction_count,
)
from ledgerspark.operators.features import attach_budget

_SPLIT_BUCKETS = 1_000_000


def category_counts(ledger: DataFrame) -> DataFrame:
    """Count transactions per account and category, and rank each account's categories by descending count."""
    counts = ledger.groupBy("account_id", "category").agg(
        F.count("*").alias("txn_count")
    )
    rank_window = Window.partitionBy("account_id").orderBy(
        F.desc("txn_count"), "category"
    )
    return counts.withColumn("category_rank", F.row_number().over(rank_window))


def preview_ledger(ledger: DataFrame, head: int = 10, tail: int = 5) -> DataFrame:
    """Return each account's earliest transactions, labelled ``head``, and latest arrivals, labelled ``tail``."""
    earliest = top_n_per_group(
        filter_dated(ledger), ["account_id"], ["txn_date", "seq"], head, "row_no"
    )
    latest = top_n_per_group(
        ledger, ["account_id"], [F.desc("seq")], tail, "row_no"
    ).withColumn(
        "row_no", F.row_number().over(Window.partitionBy("account_id").orderBy("seq"))
    )
    return earliest.withColumn("list_name", F.lit("head")).unionByName(
        latest.withColumn("list_name", F.lit("tail"))
    )


def mark_test_rows(
    ledger: DataFrame, test_fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add ``is_test`` by hashing the seed and row ID, so that each row's train/test assignment is stable."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), "account_id", "seq"), _SPLIT_BUCKETS)
    return ledger.withColumn("is_test", bucket < test_fraction * _SPLIT_BUCKETS)


def monthly_anomaly_counts(flagged: DataFrame) -> DataFrame:
    """Count anomalous and normal transactions per account and month."""
    counts = flagged.groupBy(
        "account_id", month_start(F.col("txn_date")).alias("month_start")
    ).agg(
        F.sum(transaction_count(flagged)).alias("total_transactions"),
        _anomaly_count(flagged).alias("anomalies"),
    )
    return counts.withColumn("normal", F.col("total_transactions") - F.col("anomalies"))


def count_by_source(flagged: DataFrame) -> DataFrame:
    """Count total and flagged rows per account and ``source_tag``, and add the account's overall row count."""
    counts = flagged.groupBy("account_id", "source_tag").agg(
        F.sum(transaction_count(flagged)).alias("row_count"),
        _anomaly_count(flagged).alias("flagged_count"),
    )
    return counts.withColumn(
        "account_rows", F.sum("row_count").over(Window.partitionBy("account_id"))
    )


def with_billing_cycle(
    ledger: DataFrame, start_day: int = CYCLE_START_DAY
) -> DataFrame:
    """Drop undated rows and add ``cycle_start``, the start date of each row's billing cycle."""
    return filter_dated(ledger).withColumn(
        "cycle_start", cycle_start(F.col("txn_date"), start_day)
    )


def cycle_spend(flagged: DataFrame) -> DataFrame:
    """Sum net spend and anomalous spend (null if there is none) per account, ``cycle_start`` and category."""
    amount = F.col("amount")
    return flagged.groupBy("account_id", "cycle_start", "category").agg(
        F.sum(transaction_count(flagged)).alias("txn_count"),
        sum_amounts(amount).alias("net_amount"),
        sum_amounts(F.when(F.col("any_anomaly"), amount)).alias("anomalous_amount"),
    )


def compute_cycle_trends(
    ledger: DataFrame, start_day: int = CYCLE_START_DAY
) -> DataFrame:
    """Compute the mean, standard deviation, slope and peak of net billing cycle totals per account and category.

    Empty cycles contribute no observation but still count as elapsed time. A negative slope means growing expenses.
    """
    cycles = with_billing_cycle(ledger, start_day).groupBy(
        "account_id", "category", F.col("cycle_start").alias("cycle")
    )
    cycle_totals = cycles.agg(F.sum(to_cents(F.col("amount"))).alias("cents"))
    return cycle_totals.groupBy("account_id", "category").agg(
        F.count("*").alias("cycle_count"),
        (F.avg("cents") / 100).alias("mean_amount"),
        (F.stddev_samp("cents") / 100).alias("std_amount"),
        (F.regr_slope("cents", month_number(F.col("cycle"))) / 100).alias("slope"),
        F.min_by("cycle", F.struct(-F.abs("cents"), "cycle")).alias("peak_cycle"),
    )


def compute_monthly_spend_quantiles(
    ledger: DataFrame, budgets: DataFrame, percentiles: Sequence[int] = (5, 50, 95)
) -> DataFrame:
    """Approximate the quantiles of accounts' absolute monthly net spend per category, using mergeable sketches."""
    monthly_groups = filter_dated(ledger).groupBy(
        "account_id", month_start(F.col("txn_date")), "category"
    )
    absolute_spend = monthly_groups.agg(
        F.abs(sum_amounts(F.col("amount"))).alias("size")
    )
    category_stats = absolute_spend.groupBy("category").agg(
        F.count("*").alias("account_months"),
        F.percentile_approx(
            "size", [percentile / 100 for percentile in percentiles], accuracy=2000
        ).alias("quantiles"),
    )
    quantiles = (
        F.col("quantiles")[index].alias(f"p{percentile:02d}")
        for index, percentile in enumerate(percentiles)
    )
    return attach_budget(category_stats, budgets).select(
        "category", "account_months", "budget", *quantiles
    )


def _anomaly_count(flagged: DataFrame) -> Column:
    return F.sum(F.when(F.col("any_anomaly"), transaction_count(flagged)).otherwise(0))
