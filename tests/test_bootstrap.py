"""End-to-end tests from one account's statement export and alerts to published months and hand-computed metrics."""

from datetime import date
from pathlib import Path

import pytest

from ledgerspark.plans import daily, scoring
from ledgerspark.plans.bootstrap import bootstrap
from ledgerspark.plans.state import LEDGER, MASTER, MONTHS, SCORED
from ledgerspark.sources.store import Store
from ledgerspark.sources.tables import Tables
from tests.support import alert, entry, values, write_tables

# Synthetic export in descending date order, with one duplicate line and one missing date.
EXPORT_CSV = """2025-09-03,Pizza Place,100,,0000****1111
2025-09-02,Library,5,,0000****1111
2025-09-01,Corner Market,10,,0000****1111
2025-09-01,Corner Market,10,,0000****1111
,Library,7,,0000****1111
2025-08-30,Pizza Place,20,,0000****1111
"""
ALERT_MESSAGES = [
    alert(1, "2025-09-04", 26),
    alert(2, "2025-09-03", 100),
    alert(3, "2025-09-04", 26),
]


def test_bootstrap_publishes_evaluates_and_supports_daily_runs(
    spark, tmp_path, folder, monkeypatch
):
    ignored_tables = {
        "ledger_entries": [entry(1, "2025-09-09", -1)],
        "month_files": [(1, 1, "2025-09.json", "[{}]")],
    }
    tables = Tables(
        spark,
        write_tables(
            spark, tmp_path, alert_messages=ALERT_MESSAGES, **ignored_tables
        ).folder,
        account_id=1,
    )
    Path(tables.folder, "statement_lines.csv").write_text(EXPORT_CSV)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(scoring, "merge_and_rescore_all", lambda *_: 1 / 0)
        bootstrap(tables, folder)
    assert Store(spark, folder).read(MONTHS).isEmpty()

    columns = [
        "month_key",
        "record_no",
        "source_tag",
        "amount",
        "rolling_mean",
        "budget_utilization",
        "any_anomaly",
    ]
    assert values(bootstrap(tables, folder), *columns) == [
        ("2025-08", 1, "historical", -20, -20, 0.17, False),
        ("2025-09", 1, "historical", -10, -10, 0.09, False),
        ("2025-09", 2, "historical", -5, -5, 0.05, False),
        ("2025-09", 3, "new", -26, -23, 1.05, True),
        ("2025-09", 4, "new", -100, -48.67, 1.05, True),
    ]
    store = Store(spark, folder)
    for table, count in ((MASTER, 2), (LEDGER, 6), (SCORED, 5)):
        assert values(store.read(table), "source_tag") == ["historical"] * count

    def read_evaluation_metrics() -> tuple[list, list]:
        current_store = Store(spark, folder)
        sweep_df = current_store.read(scoring.ACCOUNT_SWEEP).filter(
            "z_thresh = 3 and other_ratio_thresh < 0.4"
        )
        counts = values(
            current_store.read(scoring.MONTHLY_COUNTS),
            "month_start",
            "anomalies",
            "normal",
        )
        return counts, values(
            sweep_df,
            "budget_thresh",
            "other_ratio_thresh",
            "tp",
            "fp",
            "fn",
            "tn",
            "precision",
        )

    # A quarter of September's transactions are uncategorized, and its Food spend is 5% over budget.
    expected_sweep = [
        (1, 0.2, 2, 2, 0, 1, 0.5),
        (1, 0.3, 2, 0, 0, 3, 1),
        (1.1, 0.2, 2, 2, 0, 1, 0.5),
        (1.1, 0.3, 0, 0, 2, 3, 0),
    ]
    expected = [(date(2025, 8, 1), 0, 1), (date(2025, 9, 1), 2, 2)], expected_sweep
    assert read_evaluation_metrics() == expected
    assert daily.run_daily(tables, folder).isEmpty()
    assert (
        Store(spark, folder).folders(MONTHS) == store.folders(MONTHS)
        and read_evaluation_metrics() == expected
    )

    # One more Food transaction puts the category 13% over budget and lowers the uncategorized ratio to 20%.
    write_tables(
        spark, tmp_path, alert_messages=[*ALERT_MESSAGES, alert(4, "2025-09-05", 10)]
    )
    assert values(daily.run_daily(tables, folder), "amount", "is_added") == [
        (-10, True)
    ]
    expected_sweep = [
        (budget_thresh, other_ratio_thresh, 3, 0, 0, 3, 1)
        for budget_thresh in (1, 1.1)
        for other_ratio_thresh in (0.2, 0.3)
    ]
    assert read_evaluation_metrics() == (
        [(date(2025, 8, 1), 0, 1), (date(2025, 9, 1), 3, 2)],
        expected_sweep,
    )


def test_bootstrap_records_rejected_files_and_fails_on_existing_state(
    spark, tmp_path, folder
):
    lines = [
        (1, 2, "a.csv", False, 1, "2025-01-02,Library,5,,x"),
        (2, 2, "a.csv", False, 2, "cut"),
    ]
    tables = write_tables(spark, tmp_path, statement_lines=lines, alert_messages=[])
    assert bootstrap(tables, folder).isEmpty()
    assert values(
        spark.read.parquet(f"{folder}/rejected_files"), "file_name", "reason"
    ) == [("a.csv", "malformed")]
    Store(spark, str(tmp_path / "used")).commit()
    with pytest.raises(FileExistsError):
        bootstrap(tables, str(tmp_path / "used"))
