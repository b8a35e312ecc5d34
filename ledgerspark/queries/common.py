"""Shared helpers for the query modules."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators.anomalies import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    flag_groups,
    score_by_date,
)
from ledgerspark.sources.tables import Tables
from ledgerspark.sources.workspace import new_scratch_path


def result(df: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns (all by default), casting decimals to doubles."""
    decimal_cols = {name for name, dtype in df.dtypes if dtype.startswith("decimal")}
    selected_cols = columns or df.columns
    return df.selectExpr(
        *(
            f"double({name}) as {name}" if name in decimal_cols else name
            for name in selected_cols
        )
    )


def run_job(
    job: Callable[..., DataFrame], spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Run a batch job on the input tables, using a new scratch folder."""
    return job(
        Tables(spark, data_dir), new_scratch_path(spark, job.__name__), **options
    )


def scored_ledger(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the dated ledger rows with features and anomaly flags computed in date order."""
    tables = Tables(spark, data_dir)
    return score_by_date(tables.ledger(), tables.budgets(), thresholds)


def load_flagged_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger totals and default anomaly flags per account, month and category."""
    tables = Tables(spark, data_dir)
    return flag_groups(tables.ledger(), tables.budgets())
