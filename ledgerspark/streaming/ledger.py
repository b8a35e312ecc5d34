"""Streaming jobs over incoming ledger rows: publishing and budget monitoring."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark import schemas
from ledgerspark.functions.money import budget_utilization
from ledgerspark.operators.anomalies import DEFAULT_THRESHOLDS
from ledgerspark.operators.common import filter_dated, with_month_and_cents
from ledgerspark.operators.features import attach_budget
from ledgerspark.operators.merge import is_new
from ledgerspark.plans.publishing import upsert_months
from ledgerspark.sources.store import (
    Store,
    Table,
    partition_by_quarter,
    get_partition_values,
)
from ledgerspark.sources.tables import Tables
from ledgerspark.streaming.runner import drain_into_store, read_inbox

ACKNOWLEDGED = Table("acknowledged_rows", f"{schemas.LEDGER_ENTRIES}, is_added boolean")
BUDGET_STATUS = Table(
    "budget_status",
    "account_id bigint, month_start date, category string, txn_count bigint, cents bigint, monthly_spend double, "
    "budget double, budget_utilization double, budget_anomaly boolean",
    partition_by_quarter("month_start"),
)


def stream_publishing(
    tables: Tables,
    folder: str,
    inbox: str,
    before_commit: Callable[[Store], object] = lambda store: None,
) -> DataFrame:
    """Upsert new ledger rows into their published months as they arrive. A late row republishes its month.

    Rows are recorded in ``acknowledged_rows`` once their month is written; that table is returned. Anything
    ``before_commit`` writes to the store is committed atomically with the batch's months.
    """

    def process_batch(store: Store, batch: DataFrame) -> None:
        if not batch.isEmpty():
            store.append(ACKNOWLEDGED, upsert_months(store, tables, batch))
            before_commit(store)

    new_rows = filter_dated(
        read_inbox(tables.spark, inbox, schemas.LEDGER_ENTRIES)
    ).filter(is_new())
    drain_into_store(new_rows, folder, "publishing_batch", process_batch)
    return Store(tables.spark, folder).read(ACKNOWLEDGED)


def stream_budget_status(
    tables: Tables,
    folder: str,
    inbox: str,
    budget_thresh: float = DEFAULT_THRESHOLDS.budget_thresh,
) -> DataFrame:
    """Incrementally update the spend and budget flag per account, month and category in ``budget_status``.

    Each batch is added to the stored totals of the affected quarters. That table is the only state, so rows can
    arrive arbitrarily late without old months being held in memory.
    """
    group_keys = ["account_id", "month_start", "category"]

    def process_batch(store: Store, batch: DataFrame) -> None:
        quarters = get_partition_values(batch, BUDGET_STATUS.partitioning.expression)
        if not quarters:
            return
        totals = (
            batch.unionByName(store.read(BUDGET_STATUS, quarters).select(batch.columns))
            .groupBy(group_keys)
            .agg(F.sum("txn_count").alias("txn_count"), F.sum("cents").alias("cents"))
        )
        utilization = budget_utilization(F.col("cents"), F.col("budget_cents"))
        status = attach_budget(totals, tables.budgets()).withColumns(
            {
                "monthly_spend": F.col("cents") / 100,
                "budget_utilization": utilization,
                "budget_anomaly": utilization > budget_thresh,
            }
        )
        store.replace(BUDGET_STATUS, status, quarters)

    stream = with_month_and_cents(
        read_inbox(tables.spark, inbox, schemas.LEDGER_ENTRIES)
    )
    drain_into_store(
        stream.select(*group_keys, F.lit(1).alias("txn_count"), "cents"),
        folder,
        "budget_batch",
        process_batch,
    )
    return Store(tables.spark, folder).read(BUDGET_STATUS)
