"""Queries that flag anomalies in the stored ledger in date order and evaluate the detector."""

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators import anomalies, evaluation, rollups
from ledgerspark.operators.evaluation import METRIC_COLUMNS, THRESHOLD_COLUMNS
from ledgerspark.plans.scoring import tune_thresholds
from ledgerspark.queries.common import (
    load_flagged_groups,
    result,
    run_job,
    scored_ledger,
)
from ledgerspark.schemas import FLAG_COLUMNS, SIGNAL_COLUMNS, TRANSACTION_COLUMNS
from ledgerspark.sources.tables import Tables


def anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every dated transaction with its spike, budget and uncategorised flags."""
    scored = scored_ledger(spark, data_dir)
    return result(
        scored,
        "seq",
        *TRANSACTION_COLUMNS,
        "z_score",
        "budget_utilization",
        *FLAG_COLUMNS
    )


def anomaly_flags_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalies by majority vote (two of three signals), with a spike threshold low enough to trigger."""
    scored = scored_ledger(
        spark, data_dir, anomalies.Thresholds(z_thresh=1.5, combine_logic="majority")
    )
    with_votes = scored.withColumn("votes", anomalies.votes())
    return result(
        with_votes, "seq", "account_id", *SIGNAL_COLUMNS, "votes", "any_anomaly"
    )


def spike_prior_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag amount spikes relative to the five preceding transactions in the same category."""
    spikes = anomalies.flag_prior_spikes(Tables(spark, data_dir).ledger())
    stats_cols = ["prior_rows", "prior_mean", "prior_std"]
    return result(
        spikes,
        "seq",
        "account_id",
        "category",
        "amount",
        *stats_cols,
        "z_score",
        "spike_anomaly"
    )


def anomaly_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a short notification for each raised flag."""
    return result(
        anomalies.build_notifications(scored_ledger(spark, data_dir)),
        "seq",
        "account_id",
        "flag",
        "notice",
    )


def monthly_anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalous and normal transactions per account and month."""
    return rollups.monthly_anomaly_counts(load_flagged_groups(spark, data_dir))


def billing_cycle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate total and flagged spending by billing cycle (15th to 15th) and category."""
    tables = Tables(spark, data_dir)
    cycle_groups = anomalies.flag_groups(
        rollups.with_billing_cycle(tables.ledger()), tables.budgets(), "cycle_start"
    )
    return rollups.cycle_spend(cycle_groups)


def detection_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-account detection metrics against owners' labels, for both ``any`` and ``majority`` voting."""
    return evaluation.compute_account_metrics(_build_labeled_groups(spark, data_dir))


def threshold_sweep_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between each of the 18 threshold settings and the default detector."""
    return evaluation.sweep_thresholds(
        load_flagged_groups(spark, data_dir), "any_anomaly"
    )


def threshold_sweep_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 18 threshold settings by F1 score against owners' labels."""
    ranked = evaluation.rank_thresholds(
        evaluation.sweep_thresholds(_build_labeled_groups(spark, data_dir), "verdict")
    )
    return result(ranked, "setting_rank", *THRESHOLD_COLUMNS, *METRIC_COLUMNS)


def threshold_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune thresholds on labeled rows dated before 2025 and return them with train and test metrics."""
    setting_cols = [*THRESHOLD_COLUMNS, "combine_logic"]
    split_metrics = run_job(tune_thresholds, spark, data_dir)
    return result(
        split_metrics,
        "split_name",
        "judged_rows",
        "true_rows",
        *setting_cols,
        *METRIC_COLUMNS
    )


def _build_labeled_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    labeled = evaluation.with_verdicts(tables.ledger(), tables.reviews())
    return anomalies.flag_groups(labeled, tables.budgets(), "verdict")
