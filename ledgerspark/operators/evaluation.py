"""Evaluate the anomaly detector against account owners' verdicts and tune its thresholds.

Input rows are never duplicated per threshold setting. A single pass bins them by how many candidate thresholds each
of the three features exceeds, and every setting is evaluated on that histogram, whose size depends only on the grid.
The input may also be pre-aggregated by ``anomalies.flag_groups`` if no spike threshold is below ``MAX_ROLLING_Z``.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark import defaults
from ledgerspark.functions.dates import month_key, month_start
from ledgerspark.functions.money import ratio_or_zero
from ledgerspark.operators.anomalies import (
    VOTES_NEEDED,
    Thresholds,
    flag_anomalies,
    votes,
)
from ledgerspark.operators.common import transaction_count

THRESHOLD_COLUMNS = ["z_thresh", "budget_thresh", "other_ratio_thresh"]
METRIC_COLUMNS = ["tp", "fp", "fn", "tn", "precision", "recall", "f1"]

# Maps each histogram column to the feature expression that is binned by the candidate thresholds.
_LEVEL_EXPRESSIONS = {
    "z_level": "abs(z_score)",
    "budget_level": "budget_utilization",
    "other_level": "other_share",
}


@dataclass(frozen=True)
class ThresholdGrid:
    """Candidate values for the three thresholds. Each combination is one setting."""

    z_thresh: tuple[float, ...] = defaults.SWEEP_Z_THRESHOLDS
    budget_thresh: tuple[float, ...] = defaults.SWEEP_BUDGET_THRESHOLDS
    other_ratio_thresh: tuple[float, ...] = defaults.SWEEP_OTHER_RATIO_THRESHOLDS

    @property
    def axes(self) -> list[list[float]]:
        """The distinct values of each threshold, in ascending order."""
        return [
            sorted(set(map(float, getattr(self, name)))) for name in THRESHOLD_COLUMNS
        ]


SWEEP_GRID = ThresholdGrid()

# A finer superset of the sweep grid. Budget thresholds go very high because utilization divides by 1 for a zero budget.
TUNING_GRID = ThresholdGrid(
    z_thresh=(*(step / 10 for step in range(5, 21)), *defaults.SWEEP_Z_THRESHOLDS),
    budget_thresh=(
        0.5,
        0.75,
        *defaults.SWEEP_BUDGET_THRESHOLDS,
        1.25,
        1.5,
        2,
        2.5,
        3,
        4,
        5,
        7.5,
        10,
        20,
        50,
        100,
        250,
        1e3,
        1e6,
    ),
    other_ratio_thresh=(
        *(step / 20 for step in range(21)),
        *defaults.SWEEP_OTHER_RATIO_THRESHOLDS,
    ),
)


def with_verdicts(ledger: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add each row's latest non-null review label as ``verdict``, which is null for unlabeled rows."""
    labeled = reviews.filter("is_anomaly is not null")
    return ledger.join(
        labeled.groupBy("seq").agg(
            F.max_by("is_anomaly", "review_id").alias("verdict")
        ),
        "seq",
        "left",
    )


def compute_account_metrics(labeled: DataFrame) -> DataFrame:
    """Compute the detector's metrics against ``verdict`` per account and ``combine_logic``."""
    votes_by_logic = F.create_map(
        *(F.lit(item) for pair in VOTES_NEEDED.items() for item in pair)
    )
    counts = _count_by_label(labeled, "verdict", "account_id", votes().alias("votes"))
    counts_by_logic = counts.select(
        "*", F.explode(votes_by_logic).alias("combine_logic", "needed")
    )
    return _compute_metrics(
        counts_by_logic, ["account_id", "combine_logic"], F.expr("votes >= needed")
    )


def compute_split_metrics(
    labeled: DataFrame, thresholds: Thresholds, splits: list[str]
) -> DataFrame:
    """Compute one setting's metrics against ``verdict`` per ``split_name``, including empty ``splits``."""
    counts = _count_by_label(
        flag_anomalies(labeled, thresholds), "verdict", "split_name", "any_anomaly"
    )
    zero_counts = labeled.sparkSession.sql(
        "select explode(:splits), false, false, 0L", {"splits": splits}
    )
    metrics = _compute_metrics(
        counts.union(zero_counts), ["split_name"], F.col("any_anomaly")
    )
    return metrics.selectExpr(
        "*", "tp + fp + fn + tn as judged_rows", "tp + fn as true_rows"
    )


def sweep_thresholds(
    features: DataFrame, label_col: str, grid: ThresholdGrid = SWEEP_GRID
) -> DataFrame:
    """Compute metrics against ``label_col`` for every grid setting, flagging rows that trigger any signal."""
    return sweep_histogram(build_level_histogram(features, label_col, grid), grid)


def build_level_histogram(
    features: DataFrame, label_col: str, grid: ThresholdGrid, *keys: Column | str
) -> DataFrame:
    """Count rows by label and by the number of grid thresholds each feature exceeds. Histograms are additive."""
    levels = [
        F.expr(
            " + ".join(f"if({feature} > {threshold!r}d, 1, 0)" for threshold in axis)
        ).alias(level)
        for (level, feature), axis in zip(_LEVEL_EXPRESSIONS.items(), grid.axes)
    ]
    return _count_by_label(features, label_col, *keys, *levels)


def sweep_histogram(histogram: DataFrame, grid: ThresholdGrid) -> DataFrame:
    """Compute the ``sweep_thresholds`` metrics from one or more ``build_level_histogram`` results."""
    # A zero-count bin keeps every setting in the result when the input is empty.
    empty_bin = histogram.sparkSession.sql("select 0, 0, 0, false, 0L")
    predictions = _predict_per_setting(
        histogram.select(*_LEVEL_EXPRESSIONS, "truth", "count").union(empty_bin), grid
    )
    return _compute_metrics(predictions, THRESHOLD_COLUMNS, F.col("predicted"))


def build_monthly_histograms(
    scored: DataFrame, grid: ThresholdGrid = SWEEP_GRID
) -> DataFrame:
    """The ``rollups.monthly_anomaly_counts`` of scored rows, each with its ``level_histogram`` in the array ``levels``.

    There the truth is the default detector's flag, and ``flagged`` is the one that the rows were scored with.
    """
    default_scored = flag_anomalies(scored.withColumn("flagged", F.col("any_anomaly")))
    month = month_start(F.col("txn_date")).alias("month_start")
    bins = build_level_histogram(
        default_scored, "any_anomaly", grid, "account_id", month, "flagged"
    )
    return bins.groupBy("account_id", "month_start").agg(
        F.expr("sum(count) as total_transactions"),
        F.expr("sum(if(flagged, count, 0)) as anomalies"),
        F.expr("sum(if(flagged, 0, count)) as normal"),
        F.collect_list(
            F.struct(*_LEVEL_EXPRESSIONS, "truth", "count", "flagged")
        ).alias("levels"),
    )


def sum_histograms_by_month(histograms: DataFrame) -> DataFrame:
    """Sum the ``build_monthly_histograms`` output across accounts by ``month_key``."""
    bins = histograms.select(
        month_key(F.col("month_start")).alias("month_key"), F.inline("levels")
    )
    return bins.groupBy("month_key", *_LEVEL_EXPRESSIONS, "truth").agg(
        F.sum("count").alias("count")
    )


def update_account_sweep(
    sweep: DataFrame,
    before: DataFrame,
    after: DataFrame,
    grid: ThresholdGrid = SWEEP_GRID,
) -> DataFrame:
    """Incrementally update each account's sweep against the scored flags from changed ``build_monthly_histograms`` rows.

    Confusion counts are additive, so the ``before`` rows are subtracted from the existing ``sweep`` and the ``after``
    rows are added, without reading unchanged months. For an initial load, pass an empty ``sweep`` and ``before``.
    """
    signed_bins = [
        histograms.select("account_id", F.inline("levels")).withColumn(
            "count", sign * F.col("count")
        )
        for sign, histograms in ((-1, before), (1, after))
    ]
    deltas = (
        signed_bins[0]
        .union(signed_bins[1])
        .groupBy("account_id", *_LEVEL_EXPRESSIONS, F.col("flagged").alias("truth"))
    )
    predictions = _predict_per_setting(deltas.agg(F.sum("count").alias("count")), grid)
    keys = ["account_id", *THRESHOLD_COLUMNS]
    unpivot_sql = "stack(4, true, true, tp, true, false, fp, false, true, fn, false, false, tn) (predicted, truth, count)"
    prev_counts = sweep.selectExpr(*keys, unpivot_sql)
    return _compute_metrics(
        prev_counts.union(predictions.select(prev_counts.columns)),
        keys,
        F.col("predicted"),
    )


def rank_thresholds(sweep: DataFrame) -> DataFrame:
    """Rank a sweep with one row per setting by descending F1, breaking ties by lower thresholds."""
    return sweep.withColumn(
        "setting_rank",
        F.row_number().over(Window.orderBy(F.desc("f1"), *THRESHOLD_COLUMNS)),
    )


def learn_thresholds(
    labeled: DataFrame, grid: ThresholdGrid = TUNING_GRID
) -> Thresholds:
    """Grid-search for the thresholds and ``combine_logic`` that maximize F1 against ``verdict``."""
    axes = grid.axes
    counts = np.zeros((2, *(len(axis) + 1 for axis in axes)), dtype=np.int64)
    for z_level, budget_level, other_level, label, count in build_level_histogram(
        labeled, "verdict", grid
    ).collect():
        counts[int(label), z_level, budget_level, other_level] = count

    def compute_f1(logic: str) -> np.ndarray:
        fp, tp = (
            _count_flagged_per_setting(class_counts, VOTES_NEEDED[logic])
            for class_counts in counts
        )
        return 2 * tp / np.maximum(tp + fp + counts[1].sum(), 1)

    logic_options = list(VOTES_NEEDED)
    scores = np.stack([compute_f1(logic) for logic in logic_options])
    logic_idx, *indices = np.unravel_index(scores.argmax(), scores.shape)
    return Thresholds(
        *(axis[idx] for axis, idx in zip(axes, indices)),
        combine_logic=logic_options[logic_idx],
    )


def _predict_per_setting(histogram: DataFrame, grid: ThresholdGrid) -> DataFrame:
    """Expand each histogram bin to one row per setting, with its ``predicted`` anomaly flag."""
    settings_sql = ", ".join(
        f"struct({z!r}d as z_thresh, {budget!r}d as budget_thresh, {other!r}d as other_ratio_thresh, "
        f"z_level > {z_idx} or budget_level > {budget_idx} or other_level > {other_idx} as predicted)"
        for (z_idx, z), (budget_idx, budget), (other_idx, other) in product(
            *map(enumerate, grid.axes)
        )
    )
    return histogram.selectExpr("*", f"inline(array({settings_sql}))")


def _count_by_label(df: DataFrame, label_col: str, *keys: Column | str) -> DataFrame:
    """Count transactions per group and label (aliased as ``truth``), excluding rows with a null label."""
    groups = df.filter(F.col(label_col).isNotNull()).groupBy(
        *keys, F.col(label_col).alias("truth")
    )
    return groups.agg(F.sum(transaction_count(df)).alias("count"))


def _compute_metrics(
    label_counts: DataFrame, keys: list[str], predicted: Column
) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 per group. Ratios with a zero denominator are 0."""
    label = F.col("truth")
    outcomes = {
        "tp": predicted & label,
        "fp": predicted & ~label,
        "fn": ~predicted & label,
        "tn": ~predicted & ~label,
    }
    confusion_counts = label_counts.groupBy(keys).agg(
        *(
            F.sum(F.when(outcome, F.col("count")).otherwise(0)).alias(name)
            for name, outcome in outcomes.items()
        )
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return confusion_counts.withColumns(
        {
            "precision": ratio_or_zero(tp, tp + fp),
            "recall": ratio_or_zero(tp, tp + fn),
            "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        }
    )


def _count_flagged_per_setting(histogram: np.ndarray, votes_needed: int) -> np.ndarray:
    """Count the rows flagged by each setting, using cumulative counts of rows at or below the thresholds."""
    cumulative = histogram.cumsum(0).cumsum(1).cumsum(2)
    below_all = cumulative[:-1, :-1, :-1]
    if votes_needed == 1:
        return histogram.sum() - below_all
    below_pairwise = (
        cumulative[-1:, :-1, :-1]
        + cumulative[:-1, -1:, :-1]
        + cumulative[:-1, :-1, -1:]
    )
    return histogram.sum() - (below_pairwise - 2 * below_all)
