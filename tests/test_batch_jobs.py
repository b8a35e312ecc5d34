"""Tests for batch job outputs, idempotency and failure recovery."""

import json
from datetime import date
from decimal import Decimal
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pytest

from ledgerspark import cli
from ledgerspark.operators.anomalies import score_by_arrival
from ledgerspark.operators.evaluation import sweep_thresholds
from ledgerspark.operators.month_files import to_file_documents, file_records
from ledgerspark.operators.rollups import monthly_anomaly_counts
from ledgerspark.plans import alerts, backfill, daily, ledger, publishing, scoring
from ledgerspark.plans.state import (
    LEDGER,
    MASTER,
    MONTHS,
    SCORED,
    QUARANTINED_FILES,
    CurrentTables,
)
from ledgerspark.session import MIN_TASK_ROWS
from ledgerspark.sources.outputs import Outputs
from ledgerspark.sources.store import Store
from ledgerspark.sources.workspace import materialize
from tests.support import alert, entry, read_file_contents, values, write_tables

STATEMENT_LINES = [
    (1, 1, "a.csv", False, 1, "2025-01-09,Pizza Place #1234 ON,130.00,,0000****1111"),
    (2, 1, "a.csv", False, 2, "2025-01-02,Library,5,,0000****1111"),
    (3, 2, "a.csv", False, 1, "2025-01-02,Library,5,,0000****2222"),
    (4, 2, "a.csv", False, 2, "2025-02-30,Library,5,,0000****2222"),
    (5, 2, "a.csv", False, 3, "cut"),
]

STORED_RECORD = {
    "date": "2025-09-01 00:00:00",
    "merchant_clean": "CAFE",
    "amount": -1.0,
    "memo": {"kept": True},
}
MONTH_FILES = [
    (1, 1, "2025-09.json", json.dumps([STORED_RECORD, STORED_RECORD], indent=4)),
    (2, 2, "2025-09.json", json.dumps([STORED_RECORD, STORED_RECORD])),
    (3, 1, "2025-07.json", json.dumps([STORED_RECORD])),
    (4, 1, "2025-08.json", '[{"date": "2025-08-0'),
]


def read_published_records(store: Store) -> dict[tuple, list[dict]]:
    """Read the published JSON array for each account and month directly from disk, without Spark."""
    paths = [
        path
        for partition in store.folders(MONTHS)
        for path in sorted(read_file_contents(partition))
        if path.suffix != ".crc"
    ]
    lines = (
        line.split("\t") for path in paths for line in path.read_text().splitlines()
    )
    months = [
        (key, "".join(fields[4] for fields in group))
        for key, group in groupby(lines, itemgetter(0, 1))
    ]
    assert len(dict(months)) == len(months)
    return {
        (int(account), month): json.loads(text) for (account, month), text in months
    }


def fail(*_):
    raise OSError("stopped for the test")


def test_backfill_quarantines_invalid_files_and_skips_completed_stages(
    spark, tmp_path, folder, monkeypatch
):
    tables = write_tables(spark, tmp_path, statement_lines=STATEMENT_LINES)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(backfill, "add_features", fail)
        backfill.run_backfill(tables, folder)
    completed_stage_files = read_file_contents(folder)
    rejected_df = spark.read.parquet(f"{folder}/rejected_files")
    assert values(rejected_df, "account_id", "line_no", "reason") == [
        (2, 2, "bad_date")
    ]
    raw_bytes = b"".join(read_file_contents(f"{folder}/raw").values())
    assert (
        b"line_id,account_id,txn_date,merchant,amount" in raw_bytes
        and b"****" not in raw_bytes
    )

    assert values(
        backfill.run_backfill(tables, folder), "line_id", "budget_utilization"
    ) == [(1, 1.08), (2, 0.05)]
    all_stage_files = read_file_contents(folder)
    assert completed_stage_files.items() <= all_stage_files.items()
    backfill.run_backfill(tables, folder)
    assert read_file_contents(folder) == all_stage_files

    write_tables(spark, tmp_path, budgets=[("Food", Decimal(65))])
    assert values(
        backfill.run_backfill(tables, folder), "line_id", "budget_utilization"
    ) == [(1, 2.0), (2, 5.0)]
    assert completed_stage_files.items() <= read_file_contents(folder).items()


def test_upsert_and_recategorize_are_idempotent(spark, tmp_path, folder):
    existing_rows = [
        entry(10, "2025-01-02", -5, "Food", "LIBRARY"),
        entry(20, None, -1, "Other", "pizza", tag=None),
    ]
    tables = write_tables(
        spark, tmp_path, statement_lines=STATEMENT_LINES, ledger_entries=existing_rows
    )
    metric_columns = ["inserted", "updated", "unchanged", "net_amount"]
    assert values(ledger.upsert_statements(tables, folder), *metric_columns) == [
        (1, 1, 1, -136)
    ]
    assert values(ledger.upsert_statements(tables, folder), *metric_columns) == [
        (0, 2, 1, -136)
    ]
    assert values(ledger.recategorize(tables, folder), "seq", "new_category") == [
        (20, "Food")
    ]
    assert ledger.recategorize(tables, folder).isEmpty()
    current_tables = CurrentTables(spark, tables.folder, state_folder=folder)
    rows_by_arrival = values(current_tables.ledger(), "seq", "merchant_clean")
    assert [name for _, name in rows_by_arrival] == ["pizza", "PIZZA PLACE", "LIBRARY"]


def test_fetch_alerts_creates_master_and_deduplicates(spark, tmp_path, folder):
    messages = [
        alert(1, "2025-09-01", 5),
        alert(2, "2025-09-01", 5, "PIZZA place"),
        alert(3, "2025-09-02", 5),
    ]
    tables = write_tables(spark, tmp_path, alert_messages=messages)
    assert values(alerts.fetch_alerts(tables, folder), "message_id", "source_tag") == [
        (1, "new"),
        (3, "new"),
    ]
    assert Store(spark, folder).progress["fetch_counts"] == {
        "extracted_rows": 3,
        "new_alerts": 2,
    }
    assert values(alerts.fetch_alerts(tables, folder), "source_tag") == [
        "historical",
        "historical",
    ]


def test_noop_jobs_write_no_output(spark, tmp_path, folder):
    rows = [
        entry(1, "2025-09-01", -1),
        entry(2, "2025-09-01", -1),
        entry(3, None, -1, tag="new"),
    ]
    non_purchase_message = (
        *alert(1, "2025-09-01", 5)[:5],
        "Your statement is ready.",
        *alert(1, "2025-09-01", 5)[6:],
    )
    tables = write_tables(
        spark,
        tmp_path,
        alert_messages=[non_purchase_message],
        alert_master=[],
        ledger_entries=rows,
    )
    assert alerts.fetch_alerts(tables, folder).isEmpty()
    assert values(scoring.score_ledger(tables, folder), "row_id") == [2]
    assert publishing.publish_new_rows(tables, folder).isEmpty()
    assert not Path(folder).exists()

    assert values(alerts.quarantine_messages(tables, folder), "reason") == ["no_match"]
    assert values(spark.read.parquet(f"{folder}/rejected_messages"), "body_text") == [
        "Your statement is ready."
    ]


def test_publish_writes_only_affected_months_before_retagging(
    spark, tmp_path, folder, monkeypatch
):
    new_rows = [
        entry(1, "2025-09-01", -1, tag="new"),
        entry(2, "2025-09-02", -200, tag="new"),
        entry(3, "2025-08-02", -3, tag="new"),
    ]
    tables = write_tables(
        spark, tmp_path, ledger_entries=new_rows, month_files=MONTH_FILES
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(publishing, "retag_published", fail)
        publishing.publish_new_rows(tables, folder)
    store_after_failure = Store(spark, folder)
    months = read_published_records(store_after_failure)
    assert values(store_after_failure.read(LEDGER), "source_tag") == ["new"] * 3
    existing_record, added_record = months[1, "2025-09"]
    assert (
        existing_record == STORED_RECORD
        and len(added_record) == 19
        and added_record["budget_anomaly"]
        and added_record["month"] == "2025-09"
    )
    assert (
        set(months) == {(1, "2025-08"), (1, "2025-09")}
        and len(months[1, "2025-08"]) == 1
    )
    month_files_df = CurrentTables(
        spark, tables.folder, state_folder=folder
    ).month_files()
    assert (
        month_files_df.count() == 4
        and values(month_files_df.filter("file_id in (2, 3)"), *month_files_df.columns)
        == MONTH_FILES[1:3]
    )
    assert values(
        store_after_failure.read(QUARANTINED_FILES), "file_text", "problem"
    ) == [(MONTH_FILES[3][3], "unreadable")]

    publishing.publish_new_rows(tables, folder)
    store_after_retry = Store(spark, folder)
    assert store_after_retry.folders(MONTHS) == store_after_failure.folders(MONTHS)
    assert values(store_after_retry.read(LEDGER), "source_tag") == ["historical"] * 3


def test_month_split_across_files_forms_single_json_array(
    spark, tmp_path, folder, configure
):
    configure(
        {MIN_TASK_ROWS: 2000, "spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    rows = [entry(seq, f"2025-09-{20 - seq % 9}", -seq) for seq in range(50_000)]
    tables = write_tables(spark, tmp_path, ledger_entries=rows, month_files=MONTH_FILES)
    summary_df = publishing.rebuild_months(tables, folder)
    assert values(summary_df, "record_count", "first_date") == [
        (50_000, date(2025, 9, 20))
    ]
    store = Store(spark, folder)
    (published_records,) = read_published_records(store).values()
    assert len(store.read(MONTHS).inputFiles()) > 1
    assert [record["amount"] for record in published_records] == [
        -seq for seq in range(50_000)
    ]

    current_tables = CurrentTables(spark, tables.folder, state_folder=folder)
    assert values(
        to_file_documents(current_tables.month_files()), "month_key", "record_count"
    ) == [("2025-09", 50_000)]
    for records_df in (
        file_records(current_tables.month_files()),
        current_tables.month_records(),
    ):
        assert values(records_df, "record_no", "amount") == [
            (seq + 1, -seq) for seq in range(50_000)
        ]
    publishing.export_months(current_tables, folder)
    (export_path,) = Path(folder).glob(
        "month_arrays/account_id=1/month_key=2025-09/part-*"
    )
    assert json.loads(export_path.read_text()) == published_records


def test_refresh_republishes_only_stale_months(spark, tmp_path, folder):
    rows = [
        entry(1, "2025-09-01", -1),
        entry(2, "2025-09-05", -130),
        entry(3, "2025-09-01", -1, account=2),
    ]
    tables = write_tables(
        spark,
        tmp_path,
        ledger_entries=[*rows, entry(4, "2025-08-01", -1)],
        month_files=MONTH_FILES,
    )
    summary_df = publishing.refresh_stale_months(tables, folder).drop("added_count")
    assert values(summary_df, *summary_df.columns) == [
        (1, "2025-09", 2, -131, 2, date(2025, 9, 1), date(2025, 9, 5))
    ]
    assert {
        key: len(records)
        for key, records in read_published_records(Store(spark, folder)).items()
    } == {
        (1, "2025-07"): 0,
        (1, "2025-09"): 2,
    }
    assert publishing.refresh_stale_months(tables, folder).isEmpty()


def test_daily_job_resumes_after_failure_and_is_idempotent(
    spark, tmp_path, folder, monkeypatch
):
    tables = write_tables(
        spark,
        tmp_path,
        alert_messages=[
            alert(1, "2025-09-03", 150),
            alert(2, "2025-09-01", 1, "Cafe"),
            alert(3, "2025-10-01", 2, account=9),
        ],
        alert_master=[entry(5, "2025-09-04", -4, tag="new")],
        ledger_entries=[
            entry(7, "2025-09-01", -1),
            entry(8, "2025-09-02", -2, tag="new"),
        ],
        month_files=MONTH_FILES,
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(scoring.anomalies, "score_by_arrival", fail)
        daily.run_daily(tables, folder)
    store_after_failure = Store(spark, folder)
    assert store_after_failure.progress["daily_run"]["finished"] == ["recover", "fetch"]
    assert (
        values(store_after_failure.read(LEDGER), "seq") == [7, 8]
        and len(read_published_records(store_after_failure)[1, "2025-09"]) == 2
    )

    published_df = daily.run_daily(tables, folder)
    assert values(published_df, "amount", "is_added") == [
        (-150, True),
        (-4, True),
        (-2, True),
        (-2, True),
        (-1, False),
    ]
    store = Store(spark, folder)
    expected_counts = {
        "extracted_rows": 3,
        "new_alerts": 3,
        "scored_rows": 5,
        "new_rows": 4,
        "newly_flagged_rows": 2,
    }
    assert store.progress["daily_run"]["counts"] == expected_counts
    assert all(
        set(values(store.read(table), "source_tag")) == {"historical"}
        for table in (MASTER, LEDGER, SCORED)
    )
    assert [
        record["amount"] for record in read_published_records(store)[1, "2025-09"]
    ] == [-1, -2, -4, -150]

    assert daily.run_daily(tables, folder).isEmpty()
    store_after_rerun = Store(spark, folder)
    assert store_after_rerun.folders(MONTHS) == store.folders(MONTHS)
    assert values(store_after_rerun.read(LEDGER), "seq", "amount") == values(
        store.read(LEDGER), "seq", "amount"
    )


def test_incremental_runs_skip_unaffected_partitions_until_budgets_change(
    spark, tmp_path, folder, monkeypatch
):
    history = [
        entry(seq, f"2025-{seq // 3 + 1:02d}-01", -7 * seq, merchant="PIZZA PLACE")
        for seq in range(27)
    ]
    tables = write_tables(
        spark, tmp_path, ledger_entries=history, alert_master=history[:20]
    )
    loaded_paths, original_load = set(), Store._load
    monkeypatch.setattr(
        Store,
        "_load",
        lambda store, table, paths: loaded_paths.update(paths)
        or original_load(store, table, paths),
    )

    def run_and_verify(**table_overrides) -> tuple[set[str], set[str]]:
        """Run the daily job, compare it with a full recompute, and return the month partitions read and written."""
        paths_before = {
            path
            for table in (MASTER, LEDGER, SCORED)
            for path in Store(spark, folder).folders(table)
        }
        loaded_paths.clear()
        daily.run_daily(write_tables(spark, tmp_path, **table_overrides), folder)
        store = Store(spark, folder)
        read_paths = loaded_paths & paths_before
        changed_paths = paths_before ^ {
            path for table in (MASTER, LEDGER, SCORED) for path in store.folders(table)
        }

        recomputed_df = materialize(
            score_by_arrival(store.read(LEDGER), tables.budgets()), "expected"
        )
        sweep_df = sweep_thresholds(recomputed_df, "any_anomaly")
        for actual_df, expected_df in (
            (store.read(SCORED), recomputed_df),
            (store.read(scoring.MONTHLY_COUNTS), monthly_anomaly_counts(recomputed_df)),
            (
                Outputs(spark, folder).read_csv("threshold_sweep", sweep_df.schema),
                sweep_df,
            ),
        ):
            assert values(actual_df, *actual_df.columns) == values(
                expected_df, *actual_df.columns
            )
        return tuple(
            {path.rpartition("=")[2] for path in paths}
            for paths in (read_paths, changed_paths)
        )

    run_and_verify(alert_messages=[alert(1, "2025-09-01", 7 * 25)])
    assert run_and_verify(alert_messages=[alert(2, "2025-09-02", 5)]) == (
        {"2025-09"},
        {"2025-09"},
    )
    late_alert = alert(3, "2025-07-03", 130, landed="2025-10-03")
    replacement_alert = alert(4, "2025-08-01", 7 * 22)
    new_account_alert = alert(5, "2025-10-02", 5, account=2)
    months_read, months_written = run_and_verify(
        alert_messages=[late_alert, replacement_alert, new_account_alert]
    )
    assert months_read == {"2025-07", "2025-08", "2025-09"} and months_written == {
        *months_read,
        "2025-10",
    }
    assert Store(spark, folder).read(LEDGER).count() == 30
    assert (
        "2025-01"
        in run_and_verify(alert_messages=[], budgets=[("Food", Decimal(1))])[1]
    )


def test_log_anomalies_is_idempotent_per_load(spark, tmp_path, folder):
    rows_differing_by_category = [
        entry(1, "2025-09-01", -1),
        entry(2, "2025-09-01", -1, "Bills"),
    ]
    tables = write_tables(spark, tmp_path, ledger_entries=rows_differing_by_category)
    flag_exprs = [
        "false as spike_anomaly",
        "true as budget_anomaly",
        "false as other_anomaly",
    ]
    anomalies_df = tables.ledger().selectExpr("*", "seq as row_id", *flag_exprs)
    store = Store(spark, folder)
    scoring.log_anomalies(store, anomalies_df, 1)
    for _ in range(2):
        scoring.log_anomalies(store, anomalies_df.filter("category = 'Food'"), 2)
        assert values(store.read(scoring.ANOMALY_LOG), "load_no", "category") == [
            (1, "Bills"),
            (2, "Food"),
        ]


def test_single_day_replay_overwrites_only_that_day(spark, tmp_path, folder):
    messages = [
        alert(1, "2025-09-01", 100),
        alert(2, "2025-09-02", 50),
        alert(3, "2025-09-03", 30),
    ]
    tables = write_tables(
        spark, tmp_path, alert_messages=messages, alert_master=[], ledger_entries=[]
    )
    assert values(
        scoring.replay_backlog(tables, folder), "message_id", "budget_utilization"
    ) == [(2, 1.25), (3, 1.5)]
    write_tables(spark, tmp_path, budgets=[("Food", Decimal(160))])
    log_df = scoring.replay_backlog(tables, folder, run_day=date(2025, 9, 2))
    assert values(log_df, "run_day", "budget_utilization") == [(date(2025, 9, 3), 1.5)]


def test_backlog_replay_clears_replayed_days_without_anomalies(spark, tmp_path, folder):
    messages = [
        alert(1, "2025-09-01", 100),
        alert(2, "2025-09-02", 50),
        alert(3, "2025-10-01", 130),
    ]
    tables = write_tables(
        spark, tmp_path, alert_messages=messages, alert_master=[], ledger_entries=[]
    )
    assert values(scoring.replay_backlog(tables, folder), "message_id") == [2, 3]
    write_tables(
        spark, tmp_path, budgets=[("Food", Decimal(160))], alert_messages=messages[:2]
    )
    assert values(scoring.replay_backlog(tables, folder), "message_id") == [3]


def test_cli_runs_jobs_and_queries(spark, tmp_path, folder, capsys):
    tables = write_tables(
        spark, tmp_path, ledger_entries=[entry(1, "2025-09-01", -1, "Other", "PIZZA")]
    )
    cli.main(["run", "recategorize", "--tables", tables.folder, "--folder", folder])
    cli.main(["run", "features", "--tables", tables.folder, "--folder", folder])
    assert values(
        spark.read.parquet(f"{folder}/ledger_features"), "category", "budget"
    ) == [("Food", 120)]
    cli.main(["query", "category_counts", "--tables", tables.folder])
    assert "category_rank" in capsys.readouterr().out
