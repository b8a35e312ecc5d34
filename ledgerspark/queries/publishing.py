"""Queries that publish monthly JSON files and read them back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators import month_files
from ledgerspark.operators.month_files import FILE_KEY, RECORD_COLUMNS
from ledgerspark.plans import publishing as jobs
from ledgerspark.queries.common import result, run_job
from ledgerspark.sources.tables import Tables


def month_records_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the records of all readable month files into typed rows."""
    return result(
        run_job(jobs.scan_month_records, spark, data_dir),
        "file_id",
        "record_no",
        *FILE_KEY,
        *RECORD_COLUMNS
    )


def month_documents_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each readable month file as a single text document for embedding."""
    return month_files.to_file_documents(Tables(spark, data_dir).month_files())


def month_files_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare published month files with the ledger and flag stale ones."""
    tables = Tables(spark, data_dir)
    return month_files.compute_file_drift(tables.month_files(), tables.ledger())


def month_files_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert unpublished ledger rows into their month files and return all records of the affected months."""
    records = run_job(jobs.publish_new_rows, spark, data_dir).withColumn(
        "record_no", F.col("record_no").cast("int")
    )
    return result(
        records,
        *FILE_KEY,
        "record_no",
        "txn_date",
        "merchant_clean",
        "amount",
        "category",
        "is_added"
    )


def month_files_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all month files from the scored ledger and return summary statistics for each."""
    return run_job(jobs.rebuild_months, spark, data_dir).drop("added_count")


def month_files_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild only the stale month files and return summary statistics for each."""
    return run_job(jobs.refresh_stale_months, spark, data_dir).drop("added_count")


def scored_records_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each scored transaction as a JSON record and return it with selected fields parsed back."""
    records = run_job(jobs.export_records, spark, data_dir).withColumnRenamed(
        "date", "txn_date"
    )
    fields = ["txn_date", "merchant_clean", "amount", "z_score", "any_anomaly"]
    return result(records, "seq", "account_id", "record_json", *fields)
