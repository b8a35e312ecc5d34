"""Queries that build monthly summaries, prepare LLM prompts and validate LLM replies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators import replies, summaries
from ledgerspark.plans import reports as jobs
from ledgerspark.queries.common import load_flagged_groups, result, run_job
from ledgerspark.schemas import SUMMARY_ENTRY_FIELDS
from ledgerspark.sources.tables import Tables
from ledgerspark.sources.workspace import materialize


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize spend against budget, anomalies and the latest rolling statistics per account, month and category."""
    tables = Tables(spark, data_dir)
    category_summaries = summaries.score_and_summarize(
        tables.ledger(), tables.budgets(), summaries.category_summaries
    )
    formatted = category_summaries.withColumn(
        "anomalies", F.array_join("anomalies", ",")
    )
    return result(formatted, "account_id", "month_key", *SUMMARY_ENTRY_FIELDS)


def overall_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the monthly summaries by account and category."""
    return summaries.build_overall_summaries(load_flagged_groups(spark, data_dir))


def month_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key metrics and recommendations for each saved monthly summary."""
    return summaries.with_budget_status(
        run_job(jobs.summarize_months, spark, data_dir)
    ).select(
        "account_id",
        "month_key",
        F.col("month").alias("month_label"),
        "total_spend",
        F.array_size("categories").alias("category_count"),
        F.array_join("over_budget", "|").alias("over_budget"),
        "worst_category",
        "worst_overspend_percent",
        "recommendations",
    )


def month_report_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a prompt for each request, with its 20 nearest-neighbor transactions as context."""
    return run_job(jobs.prepare_prompts, spark, data_dir)


def summary_reply_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw LLM replies and return each reply's validation status and whether it was saved."""
    load_results = run_job(jobs.load_replies, spark, data_dir).withColumn(
        "category_count", F.array_size("categories")
    )
    result_columns = ["status", "total_spend", "category_count", "is_saved"]
    return result(load_results, "reply_id", "account_id", "month_key", *result_columns)


def summary_reply_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the arithmetic and budget values in each valid LLM reply."""
    tables = Tables(spark, data_dir)
    return replies.audit_entries(
        replies.validate_replies(tables.replies()), tables.budgets()
    )


def summary_reply_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each month's latest valid LLM summary with the ledger to find missing, extra or mismatched categories."""
    tables = Tables(spark, data_dir)
    latest_summaries = materialize(
        replies.get_latest_valid_summaries(replies.validate_replies(tables.replies())),
        "saved-summaries",
    )
    return replies.reconcile_with_ledger(latest_summaries, tables.ledger())
