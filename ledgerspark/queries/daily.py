"""Queries for the daily incremental load: merging, rescoring, flag changes and the end-to-end job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators import anomalies, merge, rollups
from ledgerspark.operators.revisions import find_flag_changes
from ledgerspark.plans import scoring
from ledgerspark.plans.bootstrap import bootstrap
from ledgerspark.plans.daily import run_daily, touched_months
from ledgerspark.queries.common import result, run_job
from ledgerspark.schemas import SCORED_COLUMNS, SIGNAL_COLUMNS, TRANSACTION_COLUMNS
from ledgerspark.sources.store import Store
from ledgerspark.sources.tables import Tables
from ledgerspark.sources.workspace import new_scratch_path

_FINDING = [*TRANSACTION_COLUMNS, "budget_utilization", "other_ratio"]


def ledger_daily_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new alert master rows into the ledger and score all rows in arrival order."""
    return result(
        run_job(scoring.score_ledger, spark, data_dir),
        "source_tag",
        "row_id",
        *SCORED_COLUMNS,
    )


def new_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new alert master rows that are anomalous relative to their account's full history."""
    flagged = anomalies.new_anomalies(
        *_load_merge_inputs(spark, data_dir)
    ).withColumnRenamed("row_id", "alert_seq")
    return result(flagged, "alert_seq", *_FINDING, "z_score", *SIGNAL_COLUMNS)


def source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and flagged rows per account and source (historical or new) after the merge."""
    ledger, incoming, budgets = _load_merge_inputs(spark, data_dir)
    merged = merge.deduplicate_transactions(merge.union_ledger(ledger, incoming))
    return rollups.count_by_source(anomalies.flag_groups(merged, budgets, "source_tag"))


def flag_changes_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return existing transactions whose flags change when new or late-arriving rows are merged into their month."""
    flag_columns = [
        f"{flag}_{state}"
        for flag in ("budget", "other", "any")
        for state in ("before", "after")
    ]
    return result(
        find_flag_changes(*_load_merge_inputs(spark, data_dir)),
        "seq",
        "account_id",
        "txn_date",
        "category",
        *flag_columns,
    )


def anomaly_log_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly log after upserting anomalies from the previous run and then the current run."""
    return result(run_job(scoring.log_pending_anomalies, spark, data_dir))


def anomaly_log_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the email backlog and return the anomalies each daily run would have raised as of its run date."""
    return result(
        run_job(scoring.replay_backlog, spark, data_dir),
        "message_id",
        "run_day",
        *_FINDING,
        *SIGNAL_COLUMNS,
    )


def daily_alert_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job and return the scored new email transactions, marking those added to a month file."""
    published = run_job(run_daily, spark, data_dir, recover=False).withColumnRenamed(
        "row_id", "message_id"
    )
    return result(published, "message_id", *SCORED_COLUMNS, "is_added")


def daily_run_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final state of each affected month after stopping and resuming a daily run.

    The run also recovers partially processed rows.
    """
    tables = Tables(spark, data_dir)
    store_path = new_scratch_path(spark, "run_daily")
    run_daily(tables, store_path, stop_after="fetch")
    run_daily(tables, store_path)
    return touched_months(Store(spark, store_path), tables)


def daily_run_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate 18 parameter settings against a daily run's flags per account, with aggregated monthly counts."""
    store_path = new_scratch_path(spark, "run_daily")
    run_daily(Tables(spark, data_dir), store_path, recover=False)
    store = Store(spark, store_path)
    counts_by_account = store.read(scoring.MONTHLY_COUNTS).groupBy("account_id")
    totals = counts_by_account.agg(
        F.count("*").alias("active_months"),
        F.count_if(F.col("anomalies") > 0).alias("flagged_months"),
        *(F.sum(name).alias(name) for name in ("anomalies", "normal")),
    )
    return store.read(scoring.ACCOUNT_SWEEP).join(totals, "account_id")


def ledger_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap accounts from statement exports and emails only, and return all published records."""
    scored_columns = [
        name for name in SCORED_COLUMNS if name not in ("account_id", "month_label")
    ]
    return result(
        run_job(bootstrap, spark, data_dir),
        "account_id",
        "month_key",
        "record_no",
        "source_tag",
        *scored_columns,
    )


def _load_merge_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the ledger, unmerged alerts and budgets."""
    tables = Tables(spark, data_dir)
    return tables.ledger(), merge.get_unmerged_alerts(tables.master()), tables.budgets()
