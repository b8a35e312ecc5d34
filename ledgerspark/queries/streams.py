"""Queries that replay a stored table through a streaming job in batches, restarting the job after each."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.money import to_cents
from ledgerspark.operators.month_files import FILE_KEY
from ledgerspark.operators.month_lines import describe_months
from ledgerspark.plans.index_audit import audit_month_index
from ledgerspark.plans.month_index import build_month_index
from ledgerspark.plans.publishing import read_published_elements
from ledgerspark.queries.common import result
from ledgerspark.schemas import SCORED_COLUMNS
from ledgerspark.sources.store import Store
from ledgerspark.sources.tables import Tables
from ledgerspark.sources.workspace import new_scratch_path
from ledgerspark.streaming import alerts, ledger, search, summaries
from ledgerspark.streaming.runner import replay_as_stream


def stream_alert_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categorised transaction for each alert in the email stream."""
    transactions, _ = _replay_job(
        alerts.stream_transactions,
        Tables(spark, data_dir),
        Tables.messages,
        "message_id",
    )
    return result(transactions.drop("landed_at"))


def stream_alert_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed transactions, excluding those already in the alert master."""
    new_alerts, _ = _replay_job(
        alerts.stream_into_master,
        Tables(spark, data_dir),
        Tables.messages,
        "message_id",
    )
    return _with_amount_cents(new_alerts)


def stream_recent_alert_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed transactions, keeping alerts that arrived within seven days of the transaction date."""
    arrival_day = "unix_date(date(landed_at))"
    on_time, _ = _replay_job(
        alerts.stream_recent_transactions,
        Tables(spark, data_dir),
        Tables.messages,
        arrival_day,
    )
    return _with_amount_cents(on_time)


def stream_ledger_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final scored ledger for each account updated by the email stream."""
    scored, _ = _replay_job(
        alerts.stream_rescoring, Tables(spark, data_dir), Tables.messages, "message_id"
    )
    return result(scored, "origin", "row_id", *SCORED_COLUMNS)


def stream_month_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final state of each published month that received streamed ledger rows."""
    tables = Tables(spark, data_dir)
    acknowledged, state_dir = _replay_job(
        ledger.stream_publishing, tables, Tables.ledger, "seq"
    )
    months = describe_months(
        read_published_elements(Store(spark, state_dir), tables, acknowledged)
    )
    return result(months, *FILE_KEY, "record_count", "added_count", "net_amount")


def stream_index_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the search index from streamed ledger rows, then audit each month."""
    tables = Tables(spark, data_dir)
    _, state_dir = _replay_job(
        search.stream_indexed_publishing, tables, Tables.ledger, "seq"
    )
    return audit_month_index(tables, state_dir)


def stream_request_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the stored index for each streamed request's 20 nearest published transactions and nearest month."""
    tables = Tables(spark, data_dir)
    state_dir = new_scratch_path(spark, "month_index")
    build_month_index(tables, state_dir)
    input_dir = f"{state_dir}/inbox"
    hits = replay_as_stream(
        tables.requests(),
        "request_id",
        input_dir,
        lambda: search.stream_answers(tables, state_dir, input_dir),
    )
    return hits.drop("batch_no", "state_version")


def stream_budget_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full ledger and return the final spend and budget flag per account, month and category."""
    budget_status, _ = _replay_job(
        ledger.stream_budget_status, Tables(spark, data_dir), Tables.ledger, "seq"
    )
    return budget_status.drop("cents")


def stream_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all model replies and return the saved summary per account and month."""
    saved, _ = _replay_job(
        summaries.stream_summaries, Tables(spark, data_dir), Tables.replies, "reply_id"
    )
    categories_expr = "array_join(categories.category, '|') as categories"
    return saved.selectExpr(
        *FILE_KEY,
        "reply_id",
        "month stated_month",
        "total_spend",
        categories_expr,
        "recommendations",
    )


def _replay_job(
    job: Callable[[Tables, str, str], DataFrame],
    tables: Tables,
    source: Callable[[Tables], DataFrame],
    order: str,
) -> tuple[DataFrame, str]:
    """Replay the source table through a streaming job and return the job's result and state directory."""
    state_dir = new_scratch_path(tables.spark, job.__name__)
    input_dir = f"{state_dir}/inbox"
    return (
        replay_as_stream(
            source(tables), order, input_dir, lambda: job(tables, state_dir, input_dir)
        ),
        state_dir,
    )


def _with_amount_cents(transactions: DataFrame) -> DataFrame:
    cents = to_cents(F.col("amount")).alias("amount_cents")
    return transactions.select(
        "account_id", "txn_date", "merchant_clean", cents, "category"
    )
