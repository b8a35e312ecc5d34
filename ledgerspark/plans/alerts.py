"""Batch jobs that ingest transactions from landed mail into the alert master and report rejected messages."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark import schemas
from ledgerspark.operators import merge
from ledgerspark.operators.alerts import (
    DEFAULT_BANK,
    Bank,
    alert_transactions,
    rejected_messages,
)
from ledgerspark.plans.state import (
    MASTER,
    NEW_ROW_PARTITIONS,
    last_position,
    open_state,
    assign_positions,
    get_range_partitions,
    retag_published,
)
from ledgerspark.sources.folders import list_files
from ledgerspark.sources.outputs import Outputs
from ledgerspark.sources.store import Store, Table
from ledgerspark.sources.tables import Tables
from ledgerspark.sources.workspace import materialize

log = logging.getLogger(__name__)

FETCHED_FILES = Table(
    "fetched_mail_files", "path string, length bigint, modified bigint, bank string"
)


class MailCursor:
    """Reads landed mail incrementally, opening only files that have not yet been fetched into the store.

    A file is reprocessed if its size or modification time has changed, or if it was read for a different bank. Only
    the listing of new files is collected to the driver, which needs it to plan the scan.
    """

    def __init__(self, store: Store, tables: Tables, bank: Bank = DEFAULT_BANK):
        self._store = store
        self._tables = tables
        self._bank = bank
        landed_files = list_files(
            tables.spark, tables.path("alert_messages")
        ).withColumn("bank", F.lit(repr(bank)))
        self._files = landed_files.join(
            store.read(FETCHED_FILES), landed_files.columns, "left_anti"
        ).toArrow()

    def transactions(self) -> DataFrame:
        """Extract and categorise the transactions in the new files."""
        file_sizes = dict(
            zip(self._files["path"].to_pylist(), self._files["length"].to_pylist())
        )
        return alert_transactions(
            self._tables.messages_in(file_sizes), self._tables.rules(), self._bank
        )

    def advance(self) -> None:
        """Mark the new files as processed. This takes effect in the same commit as the data derived from them."""
        if self._files.num_rows:
            self._store.append(
                FETCHED_FILES,
                self._store.spark.createDataFrame(self._files).coalesce(1),
            )


def fetch_into_master(
    store: Store, transactions: DataFrame
) -> tuple[DataFrame, dict[str, int]]:
    """Merge mail transactions into the master without committing, and return the new alerts and row counts.

    The first fetch also deduplicates the existing master. Later fetches read only the months that the mail covers and
    append new rows. If there are no transactions, the master is unchanged.
    """
    fetched = materialize(transactions, "fetched")
    extracted_rows = fetched.count()
    if not extracted_rows:
        return fetched, {"extracted_rows": 0, "new_alerts": 0}
    if store.notes(MASTER).get("is_collapsed"):
        retag_published(store, MASTER)
        new_alerts = append_unseen(store, fetched)
    else:
        store.replace(MASTER, merge.merge_alerts(store.read(MASTER), fetched))
        store.notes(MASTER)["is_collapsed"] = True
        last_position(store, MASTER)
        new_alerts = store.read(MASTER, NEW_ROW_PARTITIONS)
    return new_alerts, {
        "extracted_rows": extracted_rows,
        "new_alerts": new_alerts.count(),
    }


def append_unseen(store: Store, fetched: DataFrame) -> DataFrame:
    """Append transactions not yet in the master and return them as master rows. ``fetched`` is read more than once."""
    existing = store.read(MASTER, get_range_partitions(store, MASTER, fetched))
    return store.append(
        MASTER,
        merge.find_unseen_alerts(
            existing, assign_positions(store, MASTER, merge.to_master_rows(fetched))
        ),
    )


def fetch_alerts(tables: Tables, folder: str, bank: Bank = DEFAULT_BANK) -> DataFrame:
    """Merge the transactions in the newly landed mail into the stored alert master, and return the master."""
    store = open_state(tables, folder, MASTER)
    cursor = MailCursor(store, tables, bank)
    new_alerts, counts = fetch_into_master(store, cursor.transactions())
    log.info("fetched alerts: %s", counts)
    if not counts["extracted_rows"]:
        return merge.merge_alerts(store.read(MASTER), new_alerts)
    cursor.advance()
    store.commit(fetch_counts=counts)
    return store.read(MASTER)


def append_alerts(tables: Tables, folder: str, bank: Bank = DEFAULT_BANK) -> DataFrame:
    """Append mail transactions to ``alert_master_csv`` without deduplicating, and return the updated CSV master."""
    outputs = Outputs(tables.spark, folder)
    name = "alert_master_csv"
    if not outputs.has(name) and tables.has("alert_master"):
        outputs.write_csv(name, tables.master())
    fetched = merge.to_master_rows(
        alert_transactions(tables.messages(), tables.rules(), bank)
    )
    outputs.append_csv(name, fetched, schemas.ALERT_MASTER)
    return outputs.read_csv(name, schemas.ALERT_MASTER)


def quarantine_messages(
    tables: Tables, folder: str, bank: Bank = DEFAULT_BANK
) -> DataFrame:
    """Return the messages that yield no transaction, and write those from the bank to ``rejected_messages`` in full."""
    messages = tables.messages()
    from_bank = rejected_messages(messages.filter(bank.is_sender()), bank)
    quarantined = Outputs(tables.spark, folder).write_table(
        "rejected_messages", from_bank
    )
    null_body = F.lit(None).cast("string")
    from_others = messages.filter(~bank.is_sender()).withColumns(
        {"body_text": null_body, "body_html": null_body}
    )
    return quarantined.union(rejected_messages(from_others, bank))
