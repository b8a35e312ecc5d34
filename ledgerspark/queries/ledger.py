"""Queries on the stored ledger: features, categories, samples and merges."""

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators import categories, features, merge, rollups
from ledgerspark.operators.pages import add_row_number
from ledgerspark.plans import ledger as jobs
from ledgerspark.queries.common import result, run_job
from ledgerspark.schemas import FEATURE_COLUMNS, TRANSACTION_COLUMNS
from ledgerspark.sources.tables import Tables

_DETAILS = ["txn_date", "merchant_clean", "amount", "category"]


def ledger_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dated transaction with its monthly budget features and rolling statistics."""
    return result(
        run_job(jobs.build_features, spark, data_dir),
        "seq",
        *TRANSACTION_COLUMNS,
        *FEATURE_COLUMNS
    )


def budget_breach_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first transaction at which running spend exceeds the budget, per account, month and category."""
    tables = Tables(spark, data_dir)
    return features.find_budget_breaches(tables.ledger(), tables.budgets())


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each account's categories by transaction count."""
    return rollups.category_counts(Tables(spark, data_dir).ledger())


def category_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each keyword rule matches, is applied, or is shadowed by a higher-priority rule."""
    tables = Tables(spark, data_dir)
    return categories.count_rule_matches(tables.ledger(), tables.rules())


def ledger_recategorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the current rules to the full ledger and return the rows whose category changes."""
    changed = run_job(jobs.recategorize, spark, data_dir)
    return result(
        changed,
        "seq",
        "account_id",
        "merchant_clean",
        "amount",
        "old_category",
        "new_category",
    )


def uncategorized_merchants_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's ten most frequent uncategorized merchants."""
    top_merchants = categories.get_top_uncategorized_merchants(
        Tables(spark, data_dir).ledger()
    )
    return result(
        top_merchants,
        "account_id",
        "merchant_rank",
        "merchant_clean",
        "txn_count",
        "net_amount",
    )


def ledger_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's ten earliest and five most recently ingested transactions."""
    preview = rollups.preview_ledger(Tables(spark, data_dir).ledger())
    return result(preview, "account_id", "list_name", "row_no", "seq", *_DETAILS)


def ledger_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the rows in a reproducible 20% test split."""
    return result(
        run_job(jobs.split_ledger, spark, data_dir), "seq", "account_id", "is_test"
    )


def ledger_merge_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new alert master rows into the ledger and number each account's rows in arrival order."""
    numbered = add_row_number(
        run_job(jobs.merge_master, spark, data_dir), ["account_id"], ["seq"], "row_no"
    )
    return result(numbered, "account_id", "row_no", "source_tag", "row_id", *_DETAILS)


def transaction_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a deterministic content hash for each row and flag duplicates."""
    return merge.fingerprint_rows(Tables(spark, data_dir).ledger())


def cycle_trend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend trend and volatility across billing cycles, per account and category."""
    return rollups.compute_cycle_trends(Tables(spark, data_dir).ledger())


def monthly_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's monthly spend quantiles across all accounts, along with its budget."""
    tables = Tables(spark, data_dir)
    return rollups.compute_monthly_spend_quantiles(tables.ledger(), tables.budgets())
