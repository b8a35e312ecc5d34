"""Regression tests for the scalability of physical query plans."""

import re

import pytest

from ledgerspark.queries import (
    anomalies,
    forecasts,
    ledger,
    reports,
    search,
    statements,
)


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain(query) -> str:
        query(spark, odd_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (statements.statement_line_scan, 0),
        (anomalies.anomaly_flags, 1),
        (reports.category_summary, 1),
        (ledger.budget_breach_day, 1),
        (forecasts.category_month_series, 2),
        # The model adds no shuffle; the third one comes from aggregating the event calendar.
        (forecasts.forecast_staged, 3),
    ],
)
def test_core_queries_run_in_jvm_with_expected_shuffle_count(plan_of, query, shuffles):
    plan = plan_of(query)
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(forecasts.monthly_expenses)
    assert "LessThan(amount" in plan
    assert (
        "ReadSchema: struct<account_id:bigint,txn_date:date,amount:decimal(18,2)>"
        in plan
    )


@pytest.mark.parametrize(
    "query",
    [ledger.ledger_preview, ledger.uncategorized_merchants_top, search.nearest_month],
)
def test_top_k_limit_is_applied_before_shuffle(plan_of, query):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(query))


def test_threshold_sweep_scans_ledger_once(plan_of):
    assert (
        len(
            re.findall(
                r"FileScan parquet \[[^\]]*txn_date",
                plan_of(anomalies.threshold_sweep_agreement),
            )
        )
        == 1
    )
