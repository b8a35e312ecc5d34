"""Anomaly detection, with reasons and notifications for flagged transactions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.defaults import ROLLING_WINDOW_ROWS
from ledgerspark.functions.dates import month_start
from ledgerspark.functions.money import budget_utilization
from ledgerspark.operators.common import (
    filter_dated,
    top_n_per_group,
    with_month_and_cents,
)
from ledgerspark.operators.features import (
    ARRIVAL_ORDER,
    DATE_ORDER,
    plan_account_pages,
    add_features,
    add_prior_statistics,
    attach_budget,
    uncategorized_count,
)
from ledgerspark.operators.merge import is_new, deduplicate_transactions, union_ledger
from ledgerspark.operators.pages import Pages
from ledgerspark.operators.skew import lookup_join
from ledgerspark.schemas import SIGNAL_COLUMNS
from ledgerspark.sources.workspace import materialize

# Minimum number of triggered signals, out of three, for each combine_logic option.
VOTES_NEEDED = {"any": 1, "majority": 2}

# A row included in its own five-row window is at most 4 / sqrt(5) standard deviations from the mean.
# Rounding the mean and standard deviation to cents can increase its z-score up to this bound.
MAX_ROLLING_Z = 2.0

# Notification definitions: (signal column, message template, date column).
_NOTICES = (
    ("spike_anomaly", "Spike anomaly detected in %s on %s", "txn_date"),
    ("budget_anomaly", "Budget exceeded in %s for %s", "month_label"),
    ("other_anomaly", "Other anomaly in %s on %s", "txn_date"),
)


@dataclass(frozen=True)
class Thresholds:
    """Anomaly detection settings. A value equal to its threshold is not flagged.

    The default ``z_thresh`` exceeds ``MAX_ROLLING_Z``, so it never flags a spike. To detect spikes, lower it or
    use ``flag_prior_spikes``.
    """

    z_thresh: float = 3.0
    budget_thresh: float = 1.0
    other_ratio_thresh: float = 0.3
    combine_logic: str = "any"

    def __post_init__(self):
        if self.combine_logic not in VOTES_NEEDED:
            raise ValueError(
                f"unknown combine_logic {self.combine_logic!r}; choose from {sorted(VOTES_NEEDED)}"
            )


DEFAULT_THRESHOLDS = Thresholds()


def votes() -> Column:
    """Return the number of triggered signals in each row."""
    return F.expr(" + ".join(f"int({signal})" for signal in SIGNAL_COLUMNS))


def triggered_signals() -> Column:
    """Return an array of the triggered signal names in each row."""
    return F.array_compact(
        F.array(*(F.when(F.col(signal), signal) for signal in SIGNAL_COLUMNS))
    )


def flag_anomalies(
    features: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add the three signals and ``any_anomaly`` to the output of ``add_features``. Flags are never null.

    The budget signal applies to all rows in a month and category, and the uncategorized signal to all rows in a month.
    """
    signals = features.withColumns(
        {
            "spike_anomaly": _is_spike(thresholds.z_thresh),
            "budget_anomaly": F.col("budget_utilization") > thresholds.budget_thresh,
            "other_anomaly": F.col("other_share") > thresholds.other_ratio_thresh,
        }
    )
    return signals.withColumn(
        "any_anomaly", votes() >= VOTES_NEEDED[thresholds.combine_logic]
    )


def score_by_date(
    ledger: DataFrame,
    budgets: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    pages: Pages | None = None,
) -> DataFrame:
    """Compute features and flags for reports, using date order and net monthly totals."""
    return flag_anomalies(add_features(ledger, budgets, pages), thresholds)


def score_by_arrival(
    ledger: DataFrame,
    budgets: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    pages: Pages | None = None,
) -> DataFrame:
    """Compute features and flags for the daily job. Late-arriving rows are scored last and totals are expense-only."""
    pages = pages or plan_account_pages(ledger, ARRIVAL_ORDER)
    return flag_anomalies(add_features(ledger, budgets, pages, "expense"), thresholds)


def flag_groups(
    ledger: DataFrame,
    budgets: DataFrame,
    *by: Column | str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute the ``score_by_date`` flags for aggregate reports without sorting or shuffling individual rows.

    When spikes cannot trigger, all rows in an account, month and category share the same flags, so they are
    pre-aggregated by those keys plus ``by``. Each group has its ``txn_count``, total ``amount``, earliest ``txn_date``,
    monthly metrics and a null ``z_score``. For a lower spike threshold, pass scored rows to the report instead.
    """
    if thresholds.z_thresh < MAX_ROLLING_Z:
        raise ValueError(
            f"single rows can be spikes at a z_thresh below {MAX_ROLLING_Z}; use score_by_date"
        )
    month_keys = ["account_id", "month_start"]
    groups = with_month_and_cents(ledger).groupBy(*month_keys, "category", *by)
    totals = groups.agg(
        F.count("*").alias("txn_count"),
        F.sum("cents").alias("cents"),
        F.min("txn_date").alias("txn_date"),
    )
    month_window = Window.partitionBy(month_keys)
    category_window = Window.partitionBy(*month_keys, "category")
    other_count = F.sum(F.col("txn_count") * uncategorized_count()).over(month_window)
    shares = attach_budget(totals, budgets).withColumn(
        "other_share", other_count / F.sum("txn_count").over(month_window)
    )
    metrics = {
        "budget_utilization": budget_utilization(
            F.sum("cents").over(category_window), F.col("budget_cents")
        ),
        "amount": F.expr("cents * 0.01"),
        "z_score": F.lit(None).cast("double"),
    }
    return flag_anomalies(shares.withColumns(metrics), thresholds)


def merge_and_score(
    ledger: DataFrame,
    incoming: DataFrame,
    budgets: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Merge the incoming rows and score the result like ``score_by_arrival``, without updating the stored ledger."""
    combined = union_ledger(ledger, incoming)
    pages = plan_account_pages(combined, ARRIVAL_ORDER)
    merged = deduplicate_transactions(combined)
    if pages.cuts is not None:
        # Accounts split into pages are read two more times to compute the carry-over between pages.
        merged = materialize(merged, "merged")
    return flag_anomalies(add_features(merged, budgets, pages, "expense"), thresholds)


def score_unpublished(
    ledger: DataFrame, budgets: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the ``score_by_date`` results for new ledger rows only. Accounts without new rows are skipped.

    A row's features depend only on its month and the four preceding rows in its category. For each account, only the
    months from its first to its last new row are scored, with a lookback of four rows per category.
    """
    date_ranges = filter_dated(ledger).filter(is_new()).groupBy("account_id")
    date_ranges = date_ranges.agg(
        month_start(F.min("txn_date")).alias("_from"),
        F.last_day(F.max("txn_date")).alias("_to"),
    )
    histories = lookup_join(
        ledger, materialize(date_ranges, "unpublished-spans"), ["account_id"], "inner"
    )
    prior_rows = histories.filter("txn_date < _from")
    newest_first = [F.desc(name) for name in DATE_ORDER]
    lookback = top_n_per_group(
        prior_rows,
        ["account_id", "category"],
        newest_first,
        ROLLING_WINDOW_ROWS - 1,
        "_from_end",
    )
    to_score = (
        histories.filter("txn_date between _from and _to")
        .union(lookback.drop("_from_end"))
        .select(ledger.columns)
    )
    return score_by_date(
        materialize(to_score, "unpublished-months"), budgets, thresholds
    ).filter(is_new())


def new_anomalies(
    ledger: DataFrame,
    incoming: DataFrame,
    budgets: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the incoming rows that are flagged after merging with their accounts' full history."""
    scored = merge_and_score(
        _get_account_histories(incoming, ledger), incoming, budgets, thresholds
    )
    return scored.filter(is_new() & F.col("any_anomaly"))


def flag_prior_spikes(
    ledger: DataFrame, z_thresh: float = DEFAULT_THRESHOLDS.z_thresh
) -> DataFrame:
    """Flag spikes using statistics from preceding rows only, so an outlier cannot mask itself."""
    return add_prior_statistics(ledger).withColumn("spike_anomaly", _is_spike(z_thresh))


def explain_flags(scored: DataFrame) -> DataFrame:
    """Return the flagged rows with their triggered signals listed in ``reasons``."""
    return scored.filter("any_anomaly").withColumn(
        "reasons", F.array_join(triggered_signals(), ",")
    )


def build_notifications(scored: DataFrame) -> DataFrame:
    """Return one row per triggered signal, with its name in ``flag`` and a ``notice`` for the account owner."""
    candidates = [
        F.struct(
            F.lit(signal).alias("flag"),
            F.when(
                F.col(signal),
                F.format_string(template, "category", F.col(date_col).cast("string")),
            ).alias("notice"),
        )
        for signal, template, date_col in _NOTICES
    ]
    return scored.select("*", F.inline(F.array(*candidates))).filter(
        "notice is not null"
    )


def _is_spike(z_thresh: float) -> Column:
    return F.coalesce(F.abs("z_score") > z_thresh, F.lit(False))


def _get_account_histories(df: DataFrame, ledger: DataFrame) -> DataFrame:
    return lookup_join(
        ledger, df.select("account_id").distinct(), ["account_id"], "left_semi"
    )
