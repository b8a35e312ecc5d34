"""Tests for streaming jobs across micro-batches, restarts and redeliveries."""

import json
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgerspark import schemas
from ledgerspark.operators.anomalies import Thresholds, score_by_arrival
from ledgerspark.operators.merge import (
    deduplicate_transactions,
    split_replaced,
    with_provenance,
)
from ledgerspark.operators.rescoring import (
    IncrementalRescorer,
    category_tails,
    month_edges,
    rescore,
)
from ledgerspark.plans.reports import REJECTED_REPLIES, load_replies
from ledgerspark.plans.state import LEDGER, MASTER, MONTHS
from ledgerspark.session import MAX_BATCH_FILES, MAX_INLINE_RULES
from ledgerspark.sources.store import Store
from ledgerspark.sources.workspace import materialize
from ledgerspark.streaming import alerts, ledger, summaries
from tests.support import (
    BUDGETS,
    alert,
    make_arrow_table,
    entry,
    make_df,
    values,
    write_tables,
)


@pytest.fixture
def inbox(tmp_path) -> str:
    (tmp_path / "inbox").mkdir()
    return str(tmp_path / "inbox")


def write_to_inbox(inbox: str, schema: str, *rows: tuple) -> None:
    pq.write_table(
        make_arrow_table(schema, list(rows)), Path(inbox) / f"{uuid4().hex}.parquet"
    )


def run_with_injected_failure(monkeypatch, job, after_commit: bool) -> None:
    """Run a job and fail its first batch just before or just after the commit, so Spark replays it on restart."""
    original_commit = Store.commit

    def failing_commit(store: Store, **progress) -> None:
        if after_commit or not progress:
            original_commit(store, **progress)
        if progress:
            raise OSError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(Store, "commit", failing_commit)
        job()


def test_redelivered_messages_are_deduplicated(
    spark, tmp_path, folder, inbox, monkeypatch, configure
):
    configure({MAX_INLINE_RULES: 1, "spark.sql.shuffle.partitions": 2})
    tables = write_tables(spark, tmp_path)
    write_to_inbox(
        inbox,
        schemas.ALERT_MESSAGES,
        alert(1, "2025-12-01", 5),
        alert(1, "2025-12-01", 5),
    )
    run_with_injected_failure(
        monkeypatch,
        lambda: alerts.stream_transactions(tables, folder, inbox),
        after_commit=True,
    )
    write_to_inbox(
        inbox,
        schemas.ALERT_MESSAGES,
        alert(1, "2025-12-01", 5),
        alert(2, "2025-01-01", 5),
    )
    transactions = alerts.stream_transactions(tables, folder, inbox)
    assert values(transactions, "message_id", "category") == [(1, "Food"), (2, "Food")]


def test_master_deduplicates_against_full_history(
    spark, tmp_path, folder, inbox, configure
):
    configure({MAX_BATCH_FILES: 1})
    tables = write_tables(
        spark,
        tmp_path,
        alert_master=[entry(50, "2025-01-01", -5, merchant=" pizza place")],
    )
    write_to_inbox(
        inbox,
        schemas.ALERT_MESSAGES,
        alert(1, "2025-01-01", 5),
        alert(2, "2025-01-02", 6),
    )
    write_to_inbox(
        inbox,
        schemas.ALERT_MESSAGES,
        alert(3, "2025-01-02", 6, landed="2025-12-01"),
        alert(4, "2024-01-01", 7),
    )
    assert values(alerts.stream_into_master(tables, folder, inbox), "amount") == [
        -7,
        -6,
    ]
    store = Store(spark, folder)
    sequence_numbers = values(store.read(MASTER), "alert_seq")
    assert (
        store.progress["master_batch"] == 1
        and sequence_numbers[0] == 50
        and len(set(sequence_numbers)) == 3
    )


def test_dedup_state_is_evicted_once_duplicates_would_be_late(
    spark, tmp_path, folder, inbox
):
    tables = write_tables(spark, tmp_path)
    future_dated_alert = alert(3, "2025-03-01", 3, landed="2025-01-09")
    write_to_inbox(
        inbox,
        schemas.ALERT_MESSAGES,
        alert(1, "2025-01-01", 1),
        alert(2, "2025-01-02", 2),
        future_dated_alert,
    )
    alerts.stream_recent_transactions(tables, folder, inbox)
    assert values(
        Store(spark, folder).read(alerts.ALERT_DEDUP_STATE), "message_id"
    ) == [2, 3]

    duplicates = [
        alert(4, "2025-01-01", 1, landed="2025-01-09"),
        alert(5, "2025-01-02", 2, landed="2025-01-09 23:59"),
    ]
    write_to_inbox(
        inbox, schemas.ALERT_MESSAGES, *duplicates, alert(6, "2025-03-01", 3)
    )
    assert values(
        alerts.stream_recent_transactions(tables, folder, inbox), "message_id"
    ) == [1, 2, 3]
    store = Store(spark, folder)
    assert values(store.read(alerts.LATE_ALERTS), "message_id") == [4]
    assert values(store.read(alerts.ALERT_DEDUP_STATE), "message_id") == [3]


def test_rescoring_updates_earlier_rows_without_affecting_other_accounts(
    spark, tmp_path, folder, inbox
):
    existing_rows = [
        entry(1, "2025-09-01", -100),
        *(entry(seq, "2025-01-01", -1, account=2) for seq in (2, 3)),
    ]
    tables = write_tables(spark, tmp_path, ledger_entries=existing_rows)
    write_to_inbox(inbox, schemas.ALERT_MESSAGES, alert(11, "2025-10-01", 5))
    scored = alerts.stream_rescoring(tables, folder, inbox)
    assert values(scored, "row_id", "any_anomaly") == [(1, False), (11, False)]
    folders_before = set(Store(spark, folder).folders(LEDGER))

    write_to_inbox(
        inbox, schemas.ALERT_MESSAGES, alert(12, "2025-09-02", 50, landed="2025-12-01")
    )
    scored = alerts.stream_rescoring(tables, folder, inbox)
    assert values(scored, "row_id", "any_anomaly") == [
        (1, True),
        (11, False),
        (12, True),
    ]
    store = Store(spark, folder)
    assert values(store.read(alerts.NEW_ANOMALIES), "row_id") == [12]
    assert values(store.read(LEDGER).filter("account_id = 2"), "seq") == [2, 3]
    assert {
        path.rpartition("=")[2] for path in folders_before & set(store.folders(LEDGER))
    } == {"2025-01", "2025-10-new"}


def test_incremental_rescoring_matches_full_recompute(spark):
    def make_date(seq: int) -> str:
        months_late = 5 if seq % 11 == 0 else 0
        return f"2025-{max(seq // 10 - months_late, 0) + 1:02d}-{seq % 10 + 1:02d}"

    rows = [
        entry(seq, make_date(seq), -(seq**2 % 53), "Other" if seq % 17 == 0 else "Food")
        for seq in range(120)
    ]
    padded_duplicate = entry(120, make_date(98), -(98**2 % 53), merchant=" CAFE ")
    existing = with_provenance(
        make_df(spark, schemas.LEDGER_ENTRIES, [*rows, padded_duplicate])
    )
    replacement = entry(200, make_date(98), -(98**2 % 53), "Other")
    incoming_rows = [
        replacement,
        entry(201, "2026-01-01", -9),
        entry(202, make_date(1), 1, account=5),
    ]
    incoming = with_provenance(make_df(spark, schemas.LEDGER_ENTRIES, incoming_rows))
    budgets = make_df(spark, schemas.BUDGETS, BUDGETS)
    scored = materialize(score_by_arrival(existing, budgets), "scored")

    rescorer = IncrementalRescorer(
        incoming,
        category_tails(scored),
        split_replaced(existing, incoming)[1],
        month_edges(scored),
    )
    unchanged = rescorer.unchanged(scored)
    rescored = rescore(rescorer.rows_to_score(scored), budgets, Thresholds())
    expected = score_by_arrival(
        deduplicate_transactions(existing.union(incoming)), budgets
    )
    # May and July contain late-arriving rows 99 and 110, which arrive after the replaced row.
    affected_months = [(1, f"2025-{month}") for month in ("05", "07", "10", "11", "12")]
    assert values(rescorer.reopened, "account_id", "month_key") == [
        *affected_months,
        (1, "2026-01"),
        (5, "2025-01"),
    ]
    assert values(unchanged.unionByName(rescored), *scored.columns) == values(
        expected, *scored.columns
    )


def test_rows_are_acknowledged_only_when_their_month_is_committed(
    spark, tmp_path, folder, inbox, monkeypatch
):
    tables = write_tables(spark, tmp_path)
    write_to_inbox(
        inbox,
        schemas.LEDGER_ENTRIES,
        entry(1, "2025-09-01", -1, tag="new"),
        entry(2, "2025-09-01", -2),
    )
    run_with_injected_failure(
        monkeypatch,
        lambda: ledger.stream_publishing(tables, folder, inbox),
        after_commit=False,
    )
    assert not Store(spark, folder).has(ledger.ACKNOWLEDGED)
    assert values(
        ledger.stream_publishing(tables, folder, inbox), "seq", "is_added"
    ) == [(1, True)]
    folders_before = Store(spark, folder).folders(MONTHS)

    write_to_inbox(inbox, schemas.LEDGER_ENTRIES, entry(3, "2025-09-01", -1, tag="new"))
    assert values(
        ledger.stream_publishing(tables, folder, inbox), "seq", "is_added"
    ) == [(1, True), (3, False)]
    assert Store(spark, folder).folders(MONTHS) == folders_before


@pytest.mark.parametrize("after_commit", [False, True])
def test_budget_totals_count_replayed_batch_exactly_once(
    spark, tmp_path, folder, inbox, monkeypatch, after_commit
):
    tables = write_tables(spark, tmp_path)
    status_columns = ["txn_count", "monthly_spend", "budget_anomaly"]
    write_to_inbox(inbox, schemas.LEDGER_ENTRIES, entry(1, "2025-01-05", -130))
    run_with_injected_failure(
        monkeypatch,
        lambda: ledger.stream_budget_status(tables, folder, inbox),
        after_commit,
    )
    assert values(
        ledger.stream_budget_status(tables, folder, inbox), *status_columns
    ) == [(1, -130, True)]
    write_to_inbox(inbox, schemas.LEDGER_ENTRIES, entry(2, "2025-01-02", 20))
    assert values(
        ledger.stream_budget_status(tables, folder, inbox), *status_columns
    ) == [(2, -110, False)]


def make_reply(reply_id: int, month: str = "2025-07", account: int = 1) -> tuple:
    """Build a row containing a valid synthetic LLM reply."""
    summary = {
        "month": " Jülÿ ",
        "total_spend": -reply_id,
        "categories": [],
        "recommendations": "",
    }
    return reply_id, account, month, json.dumps(summary)


@pytest.mark.parametrize("direction", [1, -1])
def test_saved_summaries_are_independent_of_batch_order(
    spark, tmp_path, folder, inbox, monkeypatch, direction
):
    batches = [
        [make_reply(9), make_reply(2, "July")],
        [make_reply(3), make_reply(4, account=2), (12, 1, "2025-07", "Sorry!")],
    ]
    tables = write_tables(
        spark, tmp_path, summary_replies=[make_reply(1, "2025-06"), make_reply(5)]
    )
    load_replies(tables, folder)
    first_batch, second_batch = batches[::direction]
    write_to_inbox(inbox, schemas.SUMMARY_REPLIES, *first_batch)
    run_with_injected_failure(
        monkeypatch,
        lambda: summaries.stream_summaries(tables, folder, inbox),
        after_commit=direction > 0,
    )
    for batch in (second_batch, first_batch + second_batch):
        write_to_inbox(inbox, schemas.SUMMARY_REPLIES, *batch)
        saved = summaries.stream_summaries(tables, folder, inbox)
        assert values(saved, "reply_id", "month", "total_spend") == [
            (reply_id, " Jülÿ ", -reply_id) for reply_id in (1, 2, 4, 9)
        ]
    assert values(
        Store(spark, folder).read(REJECTED_REPLIES), "reply_id", "status"
    ) == [(12, "not_json")]
    assert values(load_replies(tables, folder), "reply_id", "is_saved") == [
        (1, True),
        (5, False),
    ]
