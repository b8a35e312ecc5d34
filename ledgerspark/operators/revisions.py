"""Track how anomaly flags change as rows are added to a month.

The budget and uncategorised signals depend only on monthly totals, and the spike signal cannot trigger at its default
threshold (see ``Thresholds``). Earlier states of the default flags can therefore be derived from the affected
months alone, without shuffling or rescoring the rest of the ledger.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.money import budget_utilization, rounded_ratio
from ledgerspark.operators.anomalies import DEFAULT_THRESHOLDS
from ledgerspark.operators.common import with_month_and_cents
from ledgerspark.operators.features import (
    ARRIVAL_ORDER,
    MONTH_KEYS,
    MONTH_CATEGORY_KEYS,
    plan_account_pages,
    attach_budget,
    uncategorized_count,
)
from ledgerspark.operators.merge import transaction_key
from ledgerspark.operators.pages import WindowSum, apply_paged_windows
from ledgerspark.operators.skew import lookup_join
from ledgerspark.sources.workspace import materialize

_ACCOUNT_MONTH_KEYS = ["account_id", "month_start"]


def find_flag_changes(
    ledger: DataFrame, incoming: DataFrame, budgets: DataFrame
) -> DataFrame:
    """Return the existing rows that are retained when the incoming rows are merged, but whose flags change."""
    rows = materialize(
        _build_validity_intervals(ledger, incoming.withColumn("arrival", F.lit(1))),
        "touched-months",
    )
    presence_masks = {
        "before": F.col("added").isNull().cast("int"),
        "after": F.col("removed").isNull().cast("int"),
    }
    sums = []
    for state, is_present in presence_masks.items():
        sums += [
            WindowSum(
                f"cents_{state}", F.col("cents") * is_present, MONTH_CATEGORY_KEYS
            ),
            WindowSum(f"rows_{state}", is_present, MONTH_KEYS),
            WindowSum(
                f"others_{state}", uncategorized_count() * is_present, MONTH_KEYS
            ),
        ]
    retained = apply_paged_windows(
        rows, plan_account_pages(rows, ARRIVAL_ORDER), sums
    ).filter("added is null and removed is null")

    flags = {}
    for state in presence_masks:
        budget_anomaly = _is_budget_anomaly(F.col(f"cents_{state}"))
        other_anomaly = _is_other_anomaly(
            F.col(f"others_{state}"), F.col(f"rows_{state}")
        )
        flags |= {
            f"budget_{state}": budget_anomaly,
            f"other_{state}": other_anomaly,
            f"any_{state}": budget_anomaly | other_anomaly,
        }
    flagged = attach_budget(retained, budgets).withColumns(flags)
    changed = flagged.filter(
        "budget_before != budget_after or other_before != other_after"
    )
    return changed.select("seq", "account_id", "txn_date", "category", *flags)


def compute_point_in_time_flags(
    ledger: DataFrame, incoming: DataFrame, budgets: DataFrame
) -> DataFrame:
    """Return each incoming row with its monthly metrics and flags as of its ``arrival``.

    ``arrival`` is a coarse time step such as a day: metrics include rows from the same step and exclude later ones.
    The incoming rows must be distinct transactions. All steps are computed together using running sums.
    """
    changes = _build_validity_intervals(ledger, incoming).selectExpr(
        "*", "stack(2, added, 1, removed, -1) as (arrival, sign)"
    )
    sign = F.col("sign")
    deltas = (
        changes.filter("sign = 1 or arrival is not null")
        .groupBy(*_ACCOUNT_MONTH_KEYS, "category", "arrival")
        .agg(
            F.sum(sign * F.col("cents")).alias("cents"),
            F.sum(sign).alias("rows"),
            F.sum(sign * uncategorized_count()).alias("others"),
        )
    )
    month_window = Window.partitionBy(_ACCOUNT_MONTH_KEYS).orderBy(
        F.asc_nulls_first("arrival")
    )
    category_window = Window.partitionBy(*_ACCOUNT_MONTH_KEYS, "category").orderBy(
        F.asc_nulls_first("arrival")
    )
    join_keys = [*_ACCOUNT_MONTH_KEYS, "category", "arrival"]
    running_totals = deltas.select(
        *join_keys,
        F.sum("cents").over(category_window).alias("category_cents"),
        F.sum("rows").over(month_window).alias("month_rows"),
        F.sum("others").over(month_window).alias("month_others"),
    ).filter("arrival is not null")

    rows = lookup_join(
        with_month_and_cents(incoming),
        materialize(running_totals, "month-states"),
        join_keys,
        "inner",
    )
    budget_anomaly = _is_budget_anomaly(F.col("category_cents"))
    other_anomaly = _is_other_anomaly(F.col("month_others"), F.col("month_rows"))
    with_budget = attach_budget(rows, budgets).withColumn(
        "merchant_clean", F.trim("merchant_clean")
    )
    return with_budget.select(
        *incoming.columns,
        budget_utilization(F.col("category_cents"), F.col("budget_cents")).alias(
            "budget_utilization"
        ),
        rounded_ratio(F.col("month_others"), F.col("month_rows")).alias("other_ratio"),
        F.lit(False).alias("spike_anomaly"),
        budget_anomaly.alias("budget_anomaly"),
        other_anomaly.alias("other_anomaly"),
        (budget_anomaly | other_anomaly).alias("any_anomaly"),
    )


def _build_validity_intervals(ledger: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the deduplicated row versions in the affected months, each with its validity interval.

    ``added`` is the arrival of an incoming row, or null for an existing row. ``removed`` is the arrival of the row
    that replaces an existing one, or null if it is not replaced.
    """
    new_rows = with_month_and_cents(incoming)
    affected_months = new_rows.select(_ACCOUNT_MONTH_KEYS).distinct()
    existing = lookup_join(
        with_month_and_cents(ledger), affected_months, _ACCOUNT_MONTH_KEYS, "left_semi"
    )
    version = F.struct("seq", "category", F.col("arrival").alias("added"))
    transactions = (
        existing.unionByName(new_rows, allowMissingColumns=True)
        .groupBy(*transaction_key())
        .agg(
            F.max(F.when(F.col("arrival").isNull(), version)).alias("old"),
            F.max(F.when(F.col("arrival").isNotNull(), version)).alias("new"),
        )
    )
    versions = transactions.selectExpr(
        "account_id",
        "txn_date",
        "amount",
        "stack(2, old, new.added, new, null) as (version, removed)",
    )
    return with_month_and_cents(
        versions.filter("version is not null").select(
            "account_id", "txn_date", "amount", "version.*", "removed"
        )
    )


def _is_budget_anomaly(category_cents: Column) -> Column:
    return (
        budget_utilization(category_cents, F.col("budget_cents"))
        > DEFAULT_THRESHOLDS.budget_thresh
    )


def _is_other_anomaly(other_count: Column, row_count: Column) -> Column:
    return F.try_divide(other_count, row_count) > DEFAULT_THRESHOLDS.other_ratio_thresh
