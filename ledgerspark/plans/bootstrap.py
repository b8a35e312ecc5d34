"""Initial load that builds the daily job's starting state from bank exports and landed mail."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.defaults import HISTORICAL
from ledgerspark.operators import merge, month_lines, statements
from ledgerspark.operators.alerts import DEFAULT_BANK, Bank
from ledgerspark.operators.categories import classify_transactions
from ledgerspark.operators.pages import add_row_number
from ledgerspark.plans.daily import NOTHING_PUBLISHED, run_daily
from ledgerspark.plans.state import LEDGER, MASTER, MONTHS, MONTHS_REBUILT
from ledgerspark.sources.outputs import Outputs
from ledgerspark.sources.store import Store
from ledgerspark.sources.tables import Tables
from ledgerspark.sources.workspace import materialize, scratch_scope

_EXPORTS_LOADED = "exports_loaded"


def bootstrap(tables: Tables, folder: str, bank: Bank = DEFAULT_BANK) -> DataFrame:
    """Build a merged, scored and published ledger from exports and mail, then read back the published records.

    The exports are loaded into the ledger in date order, with rejected files listed in ``rejected_files``. An initial
    daily run then merges in the mail and publishes every dated row. Any ledger, master or month files in the input are
    ignored. A failed run resumes on the next call; a folder with any other state raises ``FileExistsError``.
    """
    store = Store(tables.spark, folder)
    if not store.progress.get(_EXPORTS_LOADED):
        if store.version:
            raise FileExistsError(f"{store.folder} already holds state")
        with scratch_scope(tables.spark):
            store.replace(LEDGER.gathered(True), _load_exported_ledger(tables, folder))
        store.clear(MASTER)
        store.clear(MONTHS)
        store.commit(
            **dict.fromkeys((_EXPORTS_LOADED, NOTHING_PUBLISHED, MONTHS_REBUILT), True)
        )
    run_daily(tables, folder, bank=bank)
    return month_lines.scored_records(
        month_lines.parse_lines(Store(tables.spark, folder).read(MONTHS))
    )


def _load_exported_ledger(tables: Tables, folder: str) -> DataFrame:
    """Load exported transactions as historical ledger rows, ordered by date and line with null dates last.

    Rows are range-partitioned by date, so each task covers only a few months.
    """
    parsed = statements.parse_statement_lines(tables.statement_lines())
    rejected = Outputs(tables.spark, folder).write_table(
        "rejected_files", statements.rejected_files(parsed)
    )
    classified = classify_transactions(
        statements.to_signed_transactions(parsed, rejected), tables.rules()
    )
    ledger = merge.tag_source(
        merge.to_ledger_rows(classified, "line_id", "statement"), HISTORICAL
    ).drop("seq")
    ledger = materialize(
        ledger.withColumn("day", F.coalesce("txn_date", F.lit(date.max))),
        "exported-rows",
    )
    return add_row_number(ledger, [], ["day", "row_id"], "seq", in_ranges=True)
