"""Check that every query with a DuckDB SQL reference returns exactly the same rows as that reference."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from ledgerspark.queries.catalog import get_all_queries
from tests.support import LARGE_DATA_SETTINGS, assert_matches_sql, require_sample_folder

QUERIES = get_all_queries()
REFERENCE_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}

# Together these queries cover every operator with special handling for hot keys or large lookup tables.
HOT_KEY_QUERIES = [
    "statement_ingest",
    "ledger_features",
    "budget_breach_day",
    "spike_prior_rows",
    "ledger_merge_keep_last",
    "transaction_fingerprints",
    "new_anomalies",
    "flag_changes_after_merge",
    "month_files_publish",
    "forecast_frame",
    "month_text_search",
    "retrieve_top_transactions",
    "stream_ledger_rescore",
]

REALISTIC_QUERIES = [
    "statement_backfill",
    "ledger_daily_scoring",
    "month_files_drift",
    "forecast_staged",
    "retrieve_within_month",
    "summary_reply_load",
    "stream_ledger_rescore",
]

CASES = [
    *(("odd_rows", name) for name in REFERENCE_SQL),
    *(("hot_keys_split", name) for name in HOT_KEY_QUERIES),
    *(("sample_tables", name) for name in REALISTIC_QUERIES),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_dir):
    """Run the selected cases concurrently, since queries on tables this small spend most of their time waiting."""

    def compare(setup: str, name: str) -> int:
        session = spark.newSession()
        for key, value in (
            LARGE_DATA_SETTINGS if setup == "hot_keys_split" else {}
        ).items():
            session.conf.set(key, str(value))
        data_dir = (
            require_sample_folder("sf0.01") if setup == "sample_tables" else odd_dir
        )
        return assert_matches_sql(
            QUERIES[name](session, data_dir), REFERENCE_SQL[name], data_dir
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["setup"], case["name"]): pool.submit(compare, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("setup", "name"), CASES)
def test_query_matches_reference_sql(comparisons, setup, name):
    assert comparisons[setup, name].result() > 0
