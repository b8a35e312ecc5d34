"""Test queries on small synthetic inputs against hand-computed results. Budgets: Food 120, Bills 300, Other 100."""

import json
from datetime import date
from math import sqrt

import pytest

from ledgerspark.queries import (
    anomalies,
    daily,
    forecasts,
    ledger,
    publishing,
    reports,
    search,
    statements,
    streams,
)
from tests.support import entry, values, write_tables


@pytest.fixture
def run(spark, tmp_path):
    """Provide a query runner that returns the selected columns as sorted rows, with floats rounded to six places."""

    def run_query(query, columns: str, **tables) -> list[tuple]:
        rows = values(
            query(spark, write_tables(spark, tmp_path, **tables).folder),
            *columns.split(),
        )
        return [
            tuple(
                round(value, 6) if isinstance(value, float) else value for value in row
            )
            for row in rows
        ]

    return run_query


def make_reply(reply_id: int, *entries: tuple) -> tuple:
    """Build an LLM summary reply for July from (category, spend, budget, overspend percent) tuples."""
    field_names = ("category", "monthly_spend", "budget", "overspend_percent")
    categories = [
        dict(
            zip(field_names, field_values), anomalies=[], rolling_mean=0, rolling_std=0
        )
        for field_values in entries
    ]
    summary = {
        "month": "July",
        "total_spend": 0,
        "categories": categories,
        "recommendations": "",
    }
    return reply_id, 1, "2025-07", json.dumps(summary)


NESTED_FIELD_TABLES = {
    "month_files": [
        (
            1,
            1,
            "2025-07.json",
            '[{"date":"2025-07-01","merchant_clean":"CAFE","amount":-5.0,"fx":{"amount":"3.70"}},'
            ' {"date":20250701,"merchant_clean":7,"amount":"-2","raw":{"merchant_clean":"x","amount":1}},'
            ' {"merchant_clean":"a\\t],","amount":true,"category":["Food"],"source":"{new"}]',
        ),
        (2, 2, "2025-07.json", '[{}, "{}"]'),
    ],
    "ledger_entries": [
        entry(1, "2025-07-01", -5, tag="new"),
        entry(2, "2025-07-02", -6, tag="new"),
    ],
}


def test_fields_with_mismatched_types_parse_as_null(run):
    assert run(
        publishing.month_records_scan,
        "record_no txn_date merchant_clean amount category",
        **NESTED_FIELD_TABLES,
    ) == [
        (1, date(2025, 7, 1), "CAFE", -5, None),
        (2, None, None, None, None),
        (3, None, "a\t],", None, None),
    ]


def test_record_with_nested_fields_is_not_republished(run):
    published = run(
        publishing.month_files_publish,
        "record_no amount is_added",
        **NESTED_FIELD_TABLES,
    )
    assert published == [
        (1, -5, False),
        (2, None, False),
        (3, None, False),
        (4, -6, True),
    ]
    assert run(streams.stream_month_publish, "record_count added_count net_amount") == [
        (4, 1, -11)
    ]
    assert run(publishing.month_files_drift, "shared_keys missing_keys extra_keys") == [
        (1, 1, 2)
    ]


def test_month_files_drift(run):
    record = {"date": "2025-07-01 00:00:00", "merchant_clean": " CAFE ", "amount": -5}
    files = [
        (1, 1, "2025-07.json", json.dumps([record, record])),
        (2, 2, "2025-07.json", json.dumps([record | {"merchant_clean": "cafe"}])),
        (3, 3, "2025-07.json", "[]"),
        (4, 4, "2025-07.json", "[{"),
    ]
    rows = [entry(account, "2025-07-01", -5, account=account) for account in (1, 2, 4)]
    columns = "account_id shared_keys missing_keys extra_keys is_stale"
    assert run(
        publishing.month_files_drift, columns, month_files=files, ledger_entries=rows
    ) == [
        (1, 1, 0, 0, False),
        (2, 0, 1, 1, True),
        (3, 0, 0, 0, False),
    ]


def test_summary_reply_reconcile(run):
    rows = [
        entry(1, "2025-07-01", -30),
        entry(2, "2025-07-09", -20),
        entry(3, "2025-08-01", -99),
    ]
    rows += [entry(4, "2025-07-02", -7, "Bills"), entry(5, "2025-07-03", -1, "Other")]
    latest_valid_reply = make_reply(
        2,
        ("Food", -45, 120, 0),
        ("Food", -5, 120, 0),
        ("Bills", -7.01, 300, 0),
        ("Pets", -3, 0, 0),
    )
    replies = [
        make_reply(1, ("Other", -1, 100, 0)),
        latest_valid_reply,
        (3, 1, "2025-07", "Sorry."),
    ]
    columns = "category reply_id stated_spend ledger_spend finding"
    assert run(
        reports.summary_reply_reconcile,
        columns,
        ledger_entries=rows,
        summary_replies=replies,
    ) == [
        ("Bills", 2, -7.01, -7, "differs"),
        ("Food", 2, -50, -50, "agrees"),
        ("Other", 2, None, -1, "omitted"),
        ("Pets", 2, -3, None, "invented"),
    ]


def test_summary_reply_audit(run):
    reply_entries = [
        ("Food", -160, 120, 33.33),
        ("Food", -160, 100, 33.33),
        ("Shopping", -1, 0, 100),
        ("food", 0, 0, 0),
    ]
    columns = "entry_no expected_percent percent_ok budget_ok"
    assert run(
        reports.summary_reply_audit,
        columns,
        summary_replies=[make_reply(1, *reply_entries)],
    ) == [
        (1, 33.333333, True, True),
        (2, 60, False, False),
        (3, 100, True, True),
        (4, 0, True, False),
    ]


def test_flag_changes_after_merge(run):
    existing_rows = [
        entry(1, "2025-07-01", -100),
        entry(2, "2025-08-01", -130),
        entry(3, "2025-09-01", -130),
    ]
    incoming_rows = [
        entry(1, "2025-07-02", -30, tag="new"),
        entry(2, "2025-08-02", 20, tag="new"),
    ]
    incoming_rows += [
        entry(3, "2025-08-03", -1, "Other", tag="new"),
        entry(4, "2025-09-02", 20),
    ]
    columns = (
        "seq budget_before budget_after other_before other_after any_before any_after"
    )
    assert run(
        daily.flag_changes_after_merge,
        columns,
        ledger_entries=existing_rows,
        alert_master=incoming_rows,
    ) == [
        (1, False, True, False, False, False, True),
        (2, True, False, False, True, True, True),
    ]


def test_spike_prior_rows(run):
    rows = [
        entry(9, "2025-06-30", -10),
        entry(2, "2025-07-01", -12),
        entry(3, "2025-07-01", -14),
    ]
    rows += [
        entry(4, "2025-07-02", -20),
        entry(5, "2025-07-03", -500, "Bills"),
        entry(6, None, -1),
    ]
    columns = "seq prior_rows prior_mean prior_std z_score spike_anomaly"
    assert run(anomalies.spike_prior_rows, columns, ledger_entries=rows) == [
        (2, 1, -10, 0, -2, False),
        (3, 2, -11, 1.41, -2.13, False),
        (4, 3, -12, 2, -4, True),
        (5, 0, None, None, None, False),
        (9, 0, None, None, None, False),
    ]


def test_budget_breach_day(run):
    rows = [
        entry(1, "2025-07-05", -0.01),
        entry(2, "2025-07-01", -120),
        entry(3, "2025-07-09", 50),
    ]
    rows += [entry(4, "2025-08-01", -120), entry(5, "2025-07-01", 2, "Pets")]
    columns = "category seq breach_date running_spend rows_after month_spend"
    assert run(ledger.budget_breach_day, columns, ledger_entries=rows) == [
        ("Food", 1, date(2025, 7, 5), -120.01, 1, -70.01),
        ("Pets", 5, date(2025, 7, 1), 2, 0, 2),
    ]


# Excluding a March event, the amount starts at -100 and falls by 10 a month, with residuals of up to 2.
# The prediction interval's half-width is 1.2816 * 2.
TRENDING_TABLES = {
    "ledger_entries": [
        entry(n, f"2025-0{n}-10", amount)
        for n, amount in enumerate([-98, -112, -170, -132, -138], 1)
    ],
    "event_calendar": [
        ("fair", date(2025, 3, 1), 0, 0),
        ("fair", date(2025, 6, 29), 0, 2),
    ],
}


def test_forecast_staged(run):
    actual = run(
        forecasts.forecast_staged,
        "ds is_future trend seasonal event_effect yhat yhat_upper",
        **TRENDING_TABLES,
    )
    assert [row[1:] for row in actual] == [
        (False, -100, 0, 0, -100, -97.4368),
        (False, -110, 0, 0, -110, -107.4368),
        (False, -120, 0, -50, -170, -167.4368),
        (False, -130, 0, 0, -130, -127.4368),
        (False, -140, 0, 0, -140, -137.4368),
        (True, -150, 0, 0, -150, -147.4368),
        (True, -160, 0, -50, -210, -207.4368),
        (True, -170, 0, 0, -170, -167.4368),
    ]


def test_forecast_budget_outlook(run):
    columns = "months_ahead ds expected_utilization expected_overrun worst_overrun"
    assert run(forecasts.forecast_budget_outlook, columns, **TRENDING_TABLES) == [
        (1, date(2025, 6, 1), 1.25, 30, 32.5632),
        (2, date(2025, 7, 1), 1.75, 90, 92.5632),
        (3, date(2025, 8, 1), 1.416667, 50, 52.5632),
    ]


def test_month_text_search(run):
    files = [
        (3, 1, "2025-07.json", '[{"a": "pizza pizza"}]'),
        (2, 1, "2025-08.json", '[{"a": "rent"}]'),
        (1, 1, "2025-09.json", '[{"b": "Rent"}]'),
        (4, 2, "2025-07.json", '[{"pizza": "pizza"}]'),
    ]
    requests = [
        (request_id, 1, "2025-08", text, None)
        for request_id, text in enumerate(["PIZZA, rent", "rent", "tea", None])
    ]
    columns = "request_id found_month similarity"
    assert run(
        search.month_text_search, columns, month_files=files, search_requests=requests
    ) == [
        (0, "2025-07", round(2 / sqrt(10), 6)),
        (1, "2025-09", round(1 / sqrt(2), 6)),
    ]


def test_retrieval_month_coverage(run):
    def make_embedding(distance: float) -> list[float]:
        return [float(distance)] + [0.0] * 63

    documents = [
        (
            n,
            1,
            "transaction",
            "2025-07" if n >= 15 else "2025-06",
            None,
            make_embedding(n),
        )
        for n in range(24)
    ]
    documents += [
        (30, 1, "transaction", "2025-07", None, None),
        (31, 1, "month", "2025-07", None, make_embedding(0)),
    ]
    requests = [
        (1, 1, "2025-07", None, make_embedding(0)),
        (2, 2, "2025-07", None, make_embedding(0)),
        (3, 1, None, None, make_embedding(0)),
    ]
    columns = "request_id hits month_hits month_docs purity coverage"
    assert run(
        search.retrieval_month_coverage,
        columns,
        doc_vectors=documents,
        search_requests=requests,
    ) == [
        (1, 20, 5, 10, 0.25, 0.5),
        (2, 0, 0, 0, 0, 0),
    ]


def test_merchant_directory(run):
    csv_lines = [
        "2025-01-01,Pizza #1234,5,,x",
        ",pizza,2.50,,x",
        "2025-01-02,pizza,,1,x",
        "2025-01-03,Pizza #1234,1,,x",
    ]
    lines = [
        (n, 1 + n // 3, "a.csv", False, 1 + n % 3, text)
        for n, text in enumerate([*csv_lines, "2025-01-04,,9,,x"])
    ]
    columns = "merchant_clean category txn_count account_count net_amount spelling_count top_spelling"
    assert run(statements.merchant_directory, columns, statement_lines=lines) == [
        ("", "Other", 1, 1, -9, 0, None),
        ("PIZZA", "Food", 4, 2, -7.5, 2, "Pizza #1234"),
    ]


def test_cycle_trend_profile(run):
    """Food sums to -10, -20 and -40 in the billing cycles that start in January, February and April."""
    rows = [
        entry(1, "2025-01-15", -4),
        entry(2, "2025-02-14", -6),
        entry(3, "2025-02-15", -20),
    ]
    rows += [entry(4, "2025-05-01", -40), entry(5, "2025-01-01", 3, "Bills")]
    columns = "category cycle_count mean_amount std_amount slope peak_cycle"
    assert run(ledger.cycle_trend_profile, columns, ledger_entries=rows) == [
        ("Bills", 1, 3, None, None, date(2024, 12, 15)),
        ("Food", 3, -23.333333, round(sqrt(700 / 3), 6), -10, date(2025, 4, 15)),
    ]


def test_overall_summary(run):
    rows = [
        entry(1, "2025-01-01", -150),
        entry(2, "2025-03-01", 150),
        entry(3, "2025-04-01", -30),
    ]
    rows += [entry(4, "2025-04-02", -50, "Other"), entry(5, "2025-06-01", -10)]
    columns = "category active_months mean_monthly_spend over_budget_months flagged_months peak_month"
    assert run(
        reports.overall_summary,
        f"{columns} peak_overspend_percent",
        ledger_entries=rows,
    ) == [
        ("Food", 4, -10, 2, 3, "2025-01", 25),
        ("Other", 1, -50, 0, 1, "2025-04", -50),
    ]


def test_detection_metrics(run):
    """Row 1 triggers two anomaly flags, rows 2 and 3 trigger one each, and rows 4 and 5 trigger none."""
    rows = [
        entry(1, "2025-01-01", -150, "Other"),
        entry(2, "2025-02-01", -150),
        entry(3, "2025-03-01", -150),
    ]
    rows += [entry(4, "2025-04-01", -1), entry(5, "2025-05-01", -1)]
    labels = [
        (1, True),
        (2, False),
        (2, True),
        (2, None),
        (3, False),
        (4, False),
        (5, None),
        (99, True),
    ]
    reviews = [(review_id, *label, None) for review_id, label in enumerate(labels)]
    columns = "combine_logic tp fp fn tn precision recall f1"
    assert run(
        anomalies.detection_metrics,
        columns,
        ledger_entries=rows,
        anomaly_reviews=reviews,
    ) == [
        ("any", 2, 1, 0, 1, 0.666667, 1, 0.8),
        ("majority", 1, 0, 1, 2, 1, 0.5, 0.666667),
    ]


def test_transaction_fingerprints(run):
    rows = [
        entry(5, "2025-01-01", -1),
        entry(2, "2025-01-01", -1, "Bills", " cafe "),
        entry(3, "2025-01-01", 1),
    ]
    rows += [entry(7, None, -1, merchant=None), entry(8, None, -1, merchant="")]
    actual = run(
        ledger.transaction_fingerprints,
        "seq copies first_seq is_repeat fingerprint",
        ledger_entries=rows,
    )
    expected = [
        (2, 2, 2, False),
        (3, 1, 3, False),
        (5, 2, 2, True),
        (7, 2, 7, False),
        (8, 2, 7, True),
    ]
    assert [row[:4] for row in actual] == expected
    assert (
        len({row[4] for row in actual})
        == len({(row[2], row[4]) for row in actual})
        == 3
    )
