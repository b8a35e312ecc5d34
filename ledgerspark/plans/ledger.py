"""Jobs on the stored ledger: merges, recategorisation, feature engineering and a train/test split."""

from dataclasses import replace

from pyspark.sql import DataFrame

from ledgerspark.operators import merge
from ledgerspark.operators.categories import assign_category, classify_transactions
from ledgerspark.operators.features import add_features
from ledgerspark.operators.rollups import mark_test_rows
from ledgerspark.operators.statements import load_transactions
from ledgerspark.plans.state import (
    CATEGORY_TAILS,
    FULLY_SCORED,
    LEDGER,
    MASTER,
    MONTH_EDGES,
    NEW_ROW_PARTITIONS,
    SCORED,
    open_state,
)
from ledgerspark.sources.outputs import Outputs
from ledgerspark.sources.store import Store
from ledgerspark.sources.tables import Tables
from ledgerspark.sources.workspace import materialize

# Persist two count columns with the ledger so the upsert report avoids a second merge. Other readers ignore them.
_LEDGER_WITH_COUNTS = replace(
    LEDGER, schema=f"{LEDGER.schema}, stored bigint, incoming bigint"
)


def build_features(tables: Tables, folder: str) -> DataFrame:
    """Write every dated transaction with its budget features and rolling statistics to ``ledger_features``."""
    return Outputs(tables.spark, folder).write_table(
        "ledger_features", add_features(tables.ledger(), tables.budgets())
    )


def merge_master(tables: Tables, folder: str) -> DataFrame:
    """Upsert the alert master's new rows into the stored ledger, and return the merged ledger."""
    store = open_state(tables, folder, LEDGER, MASTER)
    combined = merge.union_ledger(
        store.read(LEDGER),
        merge.get_unmerged_alerts(store.read(MASTER, NEW_ROW_PARTITIONS)),
    )
    merged = store.replace(LEDGER, merge.deduplicate_transactions(combined))
    _invalidate_scores_and_commit(store)
    return merged


def upsert_statements(tables: Tables, folder: str) -> DataFrame:
    """Upsert bank exports into the stored ledger, deduplicating any overlap, and return a per-account summary."""
    store = open_state(tables, folder, LEDGER)
    classified = classify_transactions(
        load_transactions(tables.statement_lines()), tables.rules()
    )
    incoming = materialize(
        merge.to_ledger_rows(classified, "line_id", "statement"), "statement-rows"
    )
    combined = merge.union_ledger(store.read(LEDGER), incoming)
    merged = store.replace(_LEDGER_WITH_COUNTS, merge.deduplicate_with_counts(combined))
    _invalidate_scores_and_commit(store)
    return merge.summarize_upsert(merged)


def recategorize(tables: Tables, folder: str) -> DataFrame:
    """Apply the current keyword rules to the whole stored ledger, and return the rows whose category changed."""
    store = open_state(tables, folder, LEDGER)
    ledger = store.read(LEDGER).withColumnRenamed("category", "old_category")
    recategorized = assign_category(ledger, tables.rules(), "new_category")
    store.replace(LEDGER, recategorized.withColumnRenamed("new_category", "category"))
    _invalidate_scores_and_commit(store)
    return recategorized.filter("old_category != new_category")


def split_ledger(
    tables: Tables, folder: str, test_share: float = 0.2, seed: int = 42
) -> DataFrame:
    """Write a reproducible random split of the ledger to the ``train`` and ``test`` tables, and return their union."""
    outputs = Outputs(tables.spark, folder)
    flagged = mark_test_rows(tables.ledger(), test_share, seed)
    train = outputs.write_table("train", flagged.filter("not is_test"))
    return train.union(outputs.write_table("test", flagged.filter("is_test")))


def _invalidate_scores_and_commit(store: Store) -> None:
    """Clear the stored scores and commit. A ledger change makes them stale until the next scoring run."""
    for table in (SCORED, MONTH_EDGES, CATEGORY_TAILS):
        store.clear(table)
    store.progress.pop(FULLY_SCORED, None)
    store.commit()
