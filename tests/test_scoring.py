"""Tests for feature engineering, anomaly flags and threshold evaluation."""

import json
import math
from dataclasses import astuple
from datetime import date, datetime
from fractions import Fraction
from itertools import combinations_with_replacement, product
from random import Random

import numpy as np
import pytest

from ledgerspark import schemas
from ledgerspark.operators import anomalies, evaluation, rollups
from ledgerspark.operators.anomalies import Thresholds
from ledgerspark.operators.features import add_features
from ledgerspark.plans import scoring
from ledgerspark.queries import anomalies as anomaly_queries
from ledgerspark.queries import common_sql, ledger, publishing
from ledgerspark.sources.tables import Tables
from tests.support import BUDGETS, entry, make_df, run_sql, values, write_tables

EXAMPLE_LEDGER = [
    entry(1, "2024-01-03", -10),
    entry(2, "2024-01-03", -20),
    entry(3, "2024-01-14", -30),
    entry(4, "2024-01-15", -40),
    entry(5, "2024-01-20", -20.4),
    entry(6, "2024-01-21", -2.5, "Shopping"),
    entry(7, "2024-01-25", 450, "Bills"),
    entry(8, "2024-03-02", -900),
    entry(9, "2024-03-05", -15, "Other"),
    entry(10, "2024-03-06", 5, "Other"),
    entry(11, None, -77),
]


@pytest.fixture
def budgets(spark):
    return make_df(spark, schemas.BUDGETS, BUDGETS)


@pytest.fixture
def worked(spark):
    return make_df(spark, schemas.LEDGER_ENTRIES, EXAMPLE_LEDGER)


def make_ledger_from_samples(spark, samples):
    """Build a ledger with one account per sample, where each sample is an ordered list of amounts in cents."""
    rows = [
        entry(seq, "2024-01-01", f"{cents}e-2", account=account)
        for account, sample in enumerate(samples)
        for seq, cents in enumerate(sample)
    ]
    return make_df(spark, schemas.LEDGER_ENTRIES, rows)


def test_example_ledger_features(worked, budgets):
    feature_cols = [
        "cumulative_category_spend",
        "budget_utilization",
        "rolling_mean",
        "rolling_std",
        "z_score",
    ]
    assert values(
        add_features(worked, budgets),
        "seq",
        *feature_cols,
        "monthly_total_spend",
        "other_ratio",
    ) == [
        (1, -10.0, 1.0, -10.0, 0.0, 0.0, 327.1, 0.0),
        (2, -30.0, 1.0, -15.0, 7.07, -0.71, 327.1, 0.0),
        (3, -60.0, 1.0, -20.0, 10.0, -1.0, 327.1, 0.0),
        (4, -100.0, 1.0, -25.0, 12.91, -1.16, 327.1, 0.0),
        (5, -120.4, 1.0, -24.08, 11.37, 0.32, 327.1, 0.0),
        (6, -2.5, 2.5, -2.5, 0.0, 0.0, 327.1, 0.0),
        (7, 450.0, 1.5, 450.0, 0.0, 0.0, 327.1, 0.0),
        (8, -900.0, 7.5, -202.08, 390.24, -1.79, -910.0, 0.67),
        (9, -15.0, 0.1, -15.0, 0.0, 0.0, -910.0, 0.67),
        (10, -10.0, 0.1, -5.0, 14.14, 0.71, -910.0, 0.67),
    ]


@pytest.mark.parametrize(
    ("thresholds", "flagged"),
    [
        (Thresholds(), [6, 7, 8, 9, 10]),
        (Thresholds(combine_logic="majority"), [8]),
        (Thresholds(z_thresh=1.0, budget_thresh=7.5, other_ratio_thresh=0.668), [4, 8]),
    ],
)
def test_example_ledger_flags(worked, budgets, thresholds, flagged):
    assert (
        values(
            anomalies.score_by_date(worked, budgets, thresholds).where("any_anomaly"),
            "seq",
        )
        == flagged
    )


def test_score_by_arrival_scores_late_row_last(spark, budgets):
    ledger_df = make_df(
        spark,
        schemas.LEDGER_ENTRIES,
        [entry(1, "2024-01-20", -10), entry(2, "2024-01-05", 4)],
    )
    scored = anomalies.score_by_arrival(ledger_df, budgets)
    assert values(
        scored, "seq", "cumulative_category_spend", "monthly_total_spend"
    ) == [(1, -10, -10), (2, -6, -10)]


def test_notifications_and_flag_reasons(worked, budgets):
    scored = anomalies.score_by_date(worked, budgets, Thresholds(z_thresh=1.5)).where(
        "seq = 8"
    )
    assert values(anomalies.explain_flags(scored), "reasons") == [
        "spike_anomaly,budget_anomaly,other_anomaly"
    ]
    assert values(anomalies.build_notifications(scored), "notice") == [
        "Budget exceeded in Food for March 2024",
        "Other anomaly in Food on 2024-03-02",
        "Spike anomaly detected in Food on 2024-03-02",
    ]


def test_unknown_modes_raise(worked, budgets):
    with pytest.raises(ValueError, match="combine_logic"):
        Thresholds(combine_logic="all")
    with pytest.raises(ValueError, match="total"):
        add_features(worked, budgets, total="gross")


def test_rolling_stats_are_exact_from_cents_to_billions(spark, budgets):
    def compute_exact_stats(sample: list[int]) -> tuple[float, float, float]:
        mean = Fraction(sum(sample), len(sample))
        variance = sum((cents - mean) ** 2 for cents in sample) / max(
            len(sample) - 1, 1
        )
        midpoint = math.isqrt(math.floor(variance)) + Fraction(1, 2)
        stddev = round(
            midpoint + Fraction((variance > midpoint**2) - (variance < midpoint**2), 4)
        )
        z_score = round(Fraction(100 * (sample[-1] - round(mean)), stddev or 100))
        return round(mean) / 100, stddev / 100, z_score / 100

    rng, samples = Random(3), []
    for magnitude in (10**digits for digits in range(1, 14)):
        samples += [
            [rng.randrange(-magnitude, magnitude) for _ in range(7)] for _ in range(10)
        ]
        samples += [[magnitude + rng.randrange(4) for _ in range(7)] for _ in range(10)]
        samples += [
            [magnitude] * 3 + [2 * rng.randrange(magnitude) + 1] for _ in range(20)
        ]
    features = add_features(make_ledger_from_samples(spark, samples), budgets)
    for account, seq, *actual in values(
        features, "account_id", "seq", "rolling_mean", "rolling_std", "z_score"
    ):
        assert tuple(actual) == compute_exact_stats(
            samples[account][max(seq - 4, 0) : seq + 1]
        )


def test_rounding_cannot_trigger_spike_at_default_threshold(spark, budgets):
    """Exhaustively test samples with a standard deviation of a few cents, where rounding error matters most."""
    samples = [
        [*history, 0] for history in combinations_with_replacement(range(-2, 9), 4)
    ]
    samples += [[cents + 1 for cents in sample] for sample in samples]
    z_scores = values(
        add_features(make_ledger_from_samples(spark, samples), budgets), "z_score"
    )
    assert (
        max(map(abs, z_scores))
        == anomalies.MAX_ROLLING_Z
        < min(evaluation.SWEEP_GRID.z_thresh)
    )


def test_rollups_match_for_scored_rows_and_flagged_groups(worked, budgets):
    thresholds = Thresholds(z_thresh=2, budget_thresh=2, combine_logic="majority")
    ledger_df = rollups.with_billing_cycle(worked, start_day=5)
    scored = anomalies.score_by_date(ledger_df, budgets, thresholds)
    groups = anomalies.flag_groups(
        ledger_df, budgets, "cycle_start", thresholds=thresholds
    )
    for rollup in (rollups.cycle_spend, rollups.monthly_anomaly_counts):
        assert values(rollup(groups), "account_id", "*") == values(
            rollup(scored), "account_id", "*"
        )
    with pytest.raises(ValueError, match="spikes"):
        anomalies.flag_groups(ledger_df, budgets, thresholds=Thresholds(z_thresh=1.5))


def test_threshold_sweep_returns_full_grid_for_empty_input(spark, budgets):
    scored = anomalies.score_by_date(
        make_df(spark, schemas.LEDGER_ENTRIES, []), budgets
    )
    assert (
        values(
            evaluation.sweep_thresholds(scored, "any_anomaly"),
            *evaluation.METRIC_COLUMNS,
        )
        == [(0,) * 7] * 18
    )


def confusion_counts(
    rows, z_thresh, budget_thresh, other_ratio_thresh, combine_logic
) -> tuple[int, int, int, int]:
    signals = [
        abs(rows.z_score) > z_thresh,
        rows.budget_utilization > budget_thresh,
        rows.other_share > other_ratio_thresh,
    ]
    predicted = np.sum(signals, axis=0) >= anomalies.VOTES_NEEDED[combine_logic]
    labels = rows.verdict
    return tuple(
        int(np.sum((predicted == p) & (labels == t)))
        for p, t in product([True, False], repeat=2)
    )


def f1(rows, *params) -> float:
    tp, fp, fn, _ = confusion_counts(rows, *params)
    return 2 * tp / (2 * tp + fp + fn)


def test_grid_search_maximizes_training_f1(spark, data_dir):
    labels_sql = "SELECT seq, arg_max(is_anomaly, review_id) AS verdict FROM anomaly_reviews GROUP BY seq"
    features = run_sql(
        f"""SELECT txn_date, z_score, budget_utilization, other_rows / month_rows AS other_share, verdict
        FROM ({common_sql.SCORED_LEDGER}) JOIN ({labels_sql}) USING (seq) WHERE verdict IS NOT NULL""",
        data_dir,
    )
    labeled = features.to_pandas().to_records()
    is_train = labeled.txn_date < date(2025, 1, 1)
    train = labeled[is_train]
    test = labeled[~is_train]

    split_metrics = anomaly_queries.threshold_tuning(spark, data_dir)
    (best_params,) = set(
        values(split_metrics, *evaluation.THRESHOLD_COLUMNS, "combine_logic")
    )
    assert values(
        split_metrics,
        "split_name",
        "judged_rows",
        "true_rows",
        "tp",
        "fp",
        "fn",
        "tn",
        "f1",
    ) == [
        (
            name,
            len(rows),
            rows.verdict.sum(),
            *confusion_counts(rows, *best_params),
            f1(rows, *best_params),
        )
        for name, rows in (("test", test), ("train", train))
    ]
    param_grid = product(*evaluation.TUNING_GRID.axes, anomalies.VOTES_NEEDED)
    assert f1(train, *best_params) == max(f1(train, *params) for params in param_grid)


def test_scoring_uses_tuned_thresholds(spark, tmp_path, folder):
    reviews = [(seq, seq, seq == 8, datetime(2024, 4, 1)) for seq in range(1, 11)]
    master = [entry(1, "2024-01-03", -10)]
    tables = write_tables(
        spark,
        tmp_path,
        ledger_entries=EXAMPLE_LEDGER,
        anomaly_reviews=reviews,
        alert_master=master,
    )
    scoring.tune_thresholds(tables, folder)
    assert values(scoring.score_ledger(tables, folder).where("any_anomaly"), "seq") == [
        8
    ]
    assert values(
        spark.read.parquet(f"{folder}/monthly_anomaly_counts"), "anomalies", "normal"
    ) == [(0, 7), (1, 2)]
    sweep = spark.read.csv(f"{folder}/threshold_sweep", header=True)
    assert values(sweep, "tp", "fp", "fn") == [("5", "0", "0")] * 18


def test_tuning_can_select_majority_voting(spark):
    rows = [
        (z, b, o, (z > 1) + (b > 2) + (o > 0.5) >= 2)
        for z, b, o in product((0.1, 1.7), (0.1, 3.0), (0.0, 0.9))
    ]
    labeled = make_df(
        spark,
        "z_score double, budget_utilization double, other_share double, verdict boolean",
        rows,
    )
    thresholds = evaluation.learn_thresholds(labeled)
    assert (
        thresholds.combine_logic == "majority"
        and f1(labeled.toPandas(), *astuple(thresholds)) == 1
    )


def test_random_split_is_proportional_and_deterministic(spark, data_dir):
    split = ledger.ledger_random_split(spark, data_dir).toPandas()
    ledger_df = Tables(spark, data_dir).ledger()
    assert split.seq.is_unique and len(split) == ledger_df.count()
    for group in (
        split,
        *(group for _, group in split.groupby("account_id") if len(group) >= 1000),
    ):
        assert abs(group.is_test.mean() - 0.2) <= 2.5 / math.sqrt(len(group))
    subset_split = values(
        rollups.mark_test_rows(ledger_df.where("amount < -50").repartition(3)),
        "seq",
        "is_test",
    )
    assert set(subset_split) <= set(zip(split.seq, split.is_test))


def test_approximate_quantiles_are_within_rank_error(spark, data_dir):
    monthly_spend = run_sql(
        """SELECT category, abs(sum(amount))::DOUBLE AS size FROM ledger_entries WHERE txn_date IS NOT NULL
        GROUP BY account_id, date_trunc('month', txn_date), category""",
        data_dir,
    ).to_pandas()
    estimates = ledger.monthly_spend_quantiles(spark, data_dir).collect()
    assert {row.category for row in estimates} == set(monthly_spend.category)
    for row in estimates:
        sorted_spend = np.sort(
            monthly_spend[monthly_spend.category == row.category]["size"]
        )
        assert row.account_months == len(sorted_spend)
        for quantile, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            ranks = np.flatnonzero(sorted_spend == estimate) + 1
            assert (
                np.abs(ranks - quantile * len(sorted_spend)).min()
                <= 0.01 * len(sorted_spend) + 1
            )


def test_exported_records_match_scored_rows(spark, odd_dir):
    fields = ", ".join(schemas.column_names(schemas.SCORED_RECORD))
    select_sql = f"SELECT seq, txn_date::VARCHAR AS date, source_tag AS source, month_label AS month, {common_sql.SCORED_COLUMNS}"
    rows = run_sql(
        f"SELECT seq, {fields} FROM ({select_sql} FROM ({common_sql.SCORED_LEDGER}))",
        odd_dir,
    ).to_pylist()
    expected = {row.pop("seq"): row for row in rows}
    exported = publishing.scored_records_export(spark, odd_dir).collect()
    assert {row.seq: json.loads(row.record_json) for row in exported} == expected
    for row in exported:
        record = expected[row.seq]
        assert len(record) == 19 and str(row.txn_date) == record["date"]
        assert all(
            row[name] == record[name]
            for name in ("merchant_clean", "amount", "z_score", "any_anomaly")
        )
