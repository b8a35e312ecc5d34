"""Streaming jobs over alert emails: transaction extraction, deduplication and incremental ledger updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark import schemas
from ledgerspark.operators import merge
from ledgerspark.operators.alerts import (
    DEFAULT_BANK,
    Bank,
    alert_transactions,
    extract_purchases,
)
from ledgerspark.operators.categories import classify_transactions
from ledgerspark.plans.alerts import append_unseen
from ledgerspark.plans.scoring import upsert_and_rescore
from ledgerspark.plans.state import LEDGER, MASTER, SCORED, open_state
from ledgerspark.sources.store import Store, Table
from ledgerspark.sources.tables import Tables
from ledgerspark.sources.workspace import materialize
from ledgerspark.streaming.runner import drain_into_store, read_inbox

TRANSACTIONS = Table("alert_transactions", schemas.ALERT_TRANSACTIONS)
NEW_ANOMALIES = Table("new_anomalies", schemas.SCORED_LEDGER)
ON_TIME_ALERTS = Table("on_time_alerts", schemas.ALERT_TRANSACTIONS)
LATE_ALERTS = Table("late_alerts", schemas.ALERT_TRANSACTIONS)
ALERT_DEDUP_STATE = Table("remembered_alerts", schemas.ALERT_TRANSACTIONS)


def stream_transactions(
    tables: Tables, folder: str, inbox: str, bank: Bank = DEFAULT_BANK
) -> DataFrame:
    """Append each alert's categorised transaction to ``alert_transactions`` and return that table.

    Redelivered messages are deduplicated, and late messages are never dropped.
    """

    def process_batch(store: Store, purchases: DataFrame) -> None:
        store.append(TRANSACTIONS, classify_transactions(purchases, tables.rules()))

    stream = extract_purchases(
        read_inbox(tables.spark, inbox, schemas.ALERT_MESSAGES), bank
    )
    drain_into_store(stream, folder, "transactions_batch", process_batch)
    return Store(tables.spark, folder).read(TRANSACTIONS)


def stream_into_master(
    tables: Tables, folder: str, inbox: str, bank: Bank = DEFAULT_BANK
) -> DataFrame:
    """Append previously unseen transactions to the master table and return its email-sourced rows."""
    open_state(tables, folder, MASTER).commit()

    def process_batch(store: Store, messages: DataFrame) -> None:
        _append_unseen_alerts(store, alert_transactions(messages, tables.rules(), bank))

    drain_into_store(
        read_inbox(tables.spark, inbox, schemas.ALERT_MESSAGES),
        folder,
        "master_batch",
        process_batch,
    )
    return Store(tables.spark, folder).read(MASTER).filter("message_id is not null")


def stream_recent_transactions(
    tables: Tables, folder: str, inbox: str, days: int = 7, bank: Bank = DEFAULT_BANK
) -> DataFrame:
    """Deduplicate alerts that arrive at most ``days`` after their transaction date, and return all accepted so far.

    Late alerts go to ``late_alerts``. Emails must be delivered in ``landed_at`` order, so a transaction can be evicted
    as soon as any duplicate would be late, which bounds the state. A watermark cannot do this because it would evict
    by arrival time, and an alert can arrive long before its transaction date.
    """

    def process_batch(store: Store, messages: DataFrame) -> None:
        transactions = materialize(
            alert_transactions(messages, tables.rules(), bank), "fetched"
        )
        batch_date = transactions.agg(F.max(F.to_date("landed_at"))).first()[0]
        if batch_date is None:
            return
        cutoff_date = F.date_add("txn_date", days)
        is_on_time = F.to_date("landed_at") <= cutoff_date
        store.append(LATE_ALERTS, transactions.filter(~is_on_time))
        dedup_state = store.read(ALERT_DEDUP_STATE)
        unseen = store.append(
            ON_TIME_ALERTS,
            merge.find_unseen_alerts(dedup_state, transactions.filter(is_on_time)),
        )
        store.replace(
            ALERT_DEDUP_STATE,
            dedup_state.union(unseen).filter(cutoff_date >= batch_date),
        )

    drain_into_store(
        read_inbox(tables.spark, inbox, schemas.ALERT_MESSAGES),
        folder,
        "recent_batch",
        process_batch,
    )
    return Store(tables.spark, folder).read(ON_TIME_ALERTS)


def stream_rescoring(
    tables: Tables, folder: str, inbox: str, bank: Bank = DEFAULT_BANK
) -> DataFrame:
    """Upsert unseen alerts into the stored ledger as they arrive, and rescore the affected accounts.

    An account is scored in full on its first update, then incrementally from its earliest affected month. Each batch
    rewrites only the changed months. New rows flagged as anomalous go to ``new_anomalies``, and all of the batch's
    rows stay tagged as new until a publishing job consumes them. Returns the scored table.
    """
    open_state(tables, folder, MASTER, LEDGER).commit()

    def process_batch(store: Store, messages: DataFrame) -> None:
        unseen = _append_unseen_alerts(
            store, alert_transactions(messages, tables.rules(), bank)
        )
        if not unseen.isEmpty():
            scored = upsert_and_rescore(
                store,
                merge.to_ledger_rows(unseen, "message_id", "alert"),
                tables.budgets(),
            )
            store.append(NEW_ANOMALIES, scored.filter("any_anomaly"))

    drain_into_store(
        read_inbox(tables.spark, inbox, schemas.ALERT_MESSAGES),
        folder,
        "rescoring_batch",
        process_batch,
    )
    return Store(tables.spark, folder).read(SCORED)


def _append_unseen_alerts(store: Store, transactions: DataFrame) -> DataFrame:
    """Call ``append_unseen``, first partitioning any master data still in the input files by month for later batches."""
    if store.folders(MASTER, []):
        store.replace(MASTER, store.read(MASTER, []), [])
    return append_unseen(store, materialize(transactions, "fetched"))
