"""Queries on bank CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators import anomalies, categories, statements
from ledgerspark.operators.features import plan_account_pages, add_features
from ledgerspark.plans import backfill
from ledgerspark.plans.ledger import upsert_statements
from ledgerspark.queries.common import result, run_job
from ledgerspark.schemas import FEATURE_COLUMNS, TRANSACTION_COLUMNS
from ledgerspark.sources.tables import Tables
from ledgerspark.sources.workspace import materialize, new_scratch_path


def statement_line_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each export line into five string columns and a parse status."""
    parsed = statements.parse_statement_lines(Tables(spark, data_dir).statement_lines())
    return result(parsed, "line_id", "account_id", "status", *statements.FIELDS)


def statement_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each export file before ingestion, reporting whether it would be accepted and any data loss."""
    return statements.audit_files(
        statements.parse_statement_lines(Tables(spark, data_dir).statement_lines())
    )


def statement_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all parseable files and return their signed transactions from the raw stage."""
    return result(run_job(backfill.ingest_statements, spark, data_dir))


def statement_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingested transactions with normalised merchant names and categories."""
    tables = Tables(spark, data_dir)
    staging_dir = new_scratch_path(spark, "classify_statements")
    backfill.ingest_statements(tables, staging_dir)
    return result(backfill.classify_statements(tables, staging_dir))


def statement_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full backfill from the exports and return the feature stage."""
    return result(
        run_job(backfill.run_backfill, spark, data_dir),
        "line_id",
        *TRANSACTION_COLUMNS,
        *FEATURE_COLUMNS
    )


def statement_ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the exports into the ledger and return a change summary per account."""
    return run_job(upsert_statements, spark, data_dir)


def merchant_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each normalised merchant in the exports with its category, volume and raw spelling statistics."""
    tables = Tables(spark, data_dir)
    directory = categories.build_merchant_directory(
        statements.load_transactions(tables.statement_lines()), tables.rules()
    )
    volume_columns = ["txn_count", "account_count", "net_amount"]
    return result(
        directory,
        "merchant_clean",
        "category",
        *volume_columns,
        "spelling_count",
        "top_spelling"
    )


def flagged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomalous transactions directly from the exports, with their merchants and anomaly reasons."""
    tables = Tables(spark, data_dir)
    classified = categories.classify_transactions(
        statements.load_transactions(tables.statement_lines()), tables.rules()
    )
    classified = materialize(classified, "classified")
    features = add_features(
        classified,
        tables.budgets(),
        plan_account_pages(classified, backfill.STATEMENT_ORDER),
    )
    return result(
        anomalies.explain_flags(anomalies.flag_anomalies(features)),
        *classified.columns,
        "reasons"
    )
