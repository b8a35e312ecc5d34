"""The daily job: ingest landed mail into the alert master, merge and score the ledger, publish months and evaluate.

Each stage commits its tables together with a completion checkpoint. A run that stops or fails therefore
leaves the state of its last completed stage, and the next call resumes from there.

The first run scores the full history, as does any run after a budget or threshold change. Other runs produce the same
scores incrementally, opening only new mail files and reading and writing only the months affected by new rows.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark import schemas
from ledgerspark.functions.money import sum_amounts
from ledgerspark.operators import merge
from ledgerspark.operators.alerts import DEFAULT_BANK, Bank
from ledgerspark.operators.common import filter_dated, with_month_key
from ledgerspark.operators.month_files import FILE_KEY
from ledgerspark.operators.month_lines import describe_months
from ledgerspark.plans import scoring
from ledgerspark.plans.alerts import MailCursor, fetch_into_master
from ledgerspark.plans.publishing import (
    publish_all,
    read_published_elements,
    score_unpublished_rows,
    upsert_months,
)
from ledgerspark.plans.state import (
    FULLY_SCORED,
    LEDGER,
    MASTER,
    NEW_ROW_PARTITIONS,
    SCORED,
    open_state,
    get_range_partitions,
    retag_published,
)
from ledgerspark.sources.store import Store, Table
from ledgerspark.sources.tables import Tables
from ledgerspark.sources.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)

STAGES = ("recover", "fetch", "score", "publish", "retag", "evaluate")
# Progress flag: the ledger's historical rows are not yet published to any month, so the next run publishes all rows.
NOTHING_PUBLISHED = "nothing_published"

# The rows that the current run merges into the ledger, and the rows that it has published.
LEDGER_INCREMENT = Table("increment", schemas.STORED_LEDGER)
PUBLISHED_ROWS = Table("published_rows", f"{schemas.SCORED_LEDGER}, is_added boolean")


def run_daily(
    tables: Tables,
    folder: str,
    *,
    recover: bool = True,
    stop_after: str | None = None,
    bank: Bank = DEFAULT_BANK,
) -> DataFrame:
    """Run the daily job on the landed mail, or resume an incomplete run. Returns the rows that the run published.

    With ``recover``, rows that other jobs left tagged as new are processed too: those in the ledger are published
    first, and those in the master are merged before the mail. Otherwise they are treated as historical.
    ``stop_after`` names the last stage to run, for schedulers that run one stage per task.
    """
    if stop_after not in (None, *STAGES):
        raise ValueError(f"unknown stage {stop_after!r}; choose from {STAGES}")
    store = open_state(tables, folder, MASTER, LEDGER)
    run_state = store.progress.get("daily_run")
    if run_state is None or run_state["finished"] == list(STAGES):
        run_state = {"finished": [], "counts": {}}
    stages = _DailyStages(store, tables, recover, bank)
    for name in STAGES[
        len(run_state["finished"]) : STAGES.index(stop_after or STAGES[-1]) + 1
    ]:
        with scratch_scope(tables.spark):
            counts = getattr(stages, name)() or {}
        run_state = {
            "finished": [*run_state["finished"], name],
            "counts": run_state["counts"] | counts,
        }
        store.commit(daily_run=run_state)
        log.info("finished stage %s: %s", name, run_state["counts"])
    return store.read(PUBLISHED_ROWS)


def touched_months(store: Store, tables: Tables) -> DataFrame:
    """Return ledger totals and the month file's record count for each account and month the last run published to."""
    published = store.read(PUBLISHED_ROWS)
    file_stats = describe_months(read_published_elements(store, tables, published))
    by_month = with_month_key(
        store.read(SCORED, get_range_partitions(store, SCORED, published))
    ).groupBy(FILE_KEY)
    totals = by_month.agg(
        F.count("*").alias("ledger_rows"),
        sum_amounts(F.col("amount")).alias("net_amount"),
        F.count_if("any_anomaly").alias("flagged_rows"),
    )
    return totals.join(
        file_stats.select(*FILE_KEY, F.col("record_count").alias("file_records")),
        FILE_KEY,
    )


@dataclass(frozen=True)
class _DailyStages:
    """Implements the daily job's stages, which exchange data only through the store."""

    store: Store
    tables: Tables
    takes_up_new_rows: bool
    bank: Bank

    def recover(self) -> None:
        self.store.clear(PUBLISHED_ROWS)
        unpublished = filter_dated(self.store.read(LEDGER, NEW_ROW_PARTITIONS)).filter(
            merge.is_new()
        )
        if self.takes_up_new_rows and not unpublished.isEmpty():
            scored = score_unpublished_rows(self.store, self.tables.budgets())
            self.store.append(
                PUBLISHED_ROWS, upsert_months(self.store, self.tables, scored)
            )

    def fetch(self) -> dict[str, int]:
        unmerged = merge.get_unmerged_alerts(
            self.store.read(MASTER, NEW_ROW_PARTITIONS)
        )
        cursor = MailCursor(self.store, self.tables, self.bank)
        new_alerts, counts = fetch_into_master(self.store, cursor.transactions())
        cursor.advance()
        increment = merge.to_ledger_rows(new_alerts, "message_id", "alert")
        self.store.replace(
            LEDGER_INCREMENT,
            (
                merge.union_in_arrival_order(unmerged, increment)
                if self.takes_up_new_rows
                else increment
            ),
        )
        return counts

    def score(self) -> dict[str, int]:
        store = self.store
        increment = self.store.read(LEDGER_INCREMENT)
        budgets = self.tables.budgets()
        if store.progress.get(FULLY_SCORED) != scoring.get_scoring_fingerprint(
            store, budgets
        ):
            scoring.merge_and_rescore_all(store, increment, budgets)
        else:
            retag_published(store, LEDGER, SCORED)
            if not increment.isEmpty():
                deduplicated = materialize(
                    merge.deduplicate_transactions(increment), "increment"
                )
                scoring.upsert_and_rescore(store, deduplicated, budgets)
        return scoring.count_new_scores(store)

    def publish(self) -> None:
        store = self.store
        new_rows = self.store.read(SCORED, NEW_ROW_PARTITIONS)
        if store.progress.pop(NOTHING_PUBLISHED, False):
            publish_all(store, store.read(SCORED))
            store.append(PUBLISHED_ROWS, new_rows.withColumn("is_added", F.lit(True)))
        elif store.folders(SCORED, NEW_ROW_PARTITIONS):
            store.append(PUBLISHED_ROWS, upsert_months(store, self.tables, new_rows))

    def retag(self) -> None:
        retag_published(self.store, MASTER, LEDGER, SCORED)

    def evaluate(self) -> dict[str, int]:
        return scoring.evaluate_scores(self.store)
