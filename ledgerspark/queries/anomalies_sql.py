"""DuckDB reference SQL for the anomaly queries."""

from ledgerspark.queries import common_sql as common
from ledgerspark.queries.common_sql import SCORED_LEDGER

_LABELED_ROWS = f"""
FROM ({SCORED_LEDGER}) JOIN (
    SELECT seq, arg_max(is_anomaly, review_id) AS truth FROM anomaly_reviews WHERE is_anomaly IS NOT NULL GROUP BY seq
) USING (seq)"""

_METRICS = """count(*) FILTER (predicted AND truth) AS tp, count(*) FILTER (predicted AND NOT truth) AS fp,
    count(*) FILTER (NOT predicted AND truth) AS fn, count(*) FILTER (NOT predicted AND NOT truth) AS tn,
    if(tp = 0, 0, tp / (tp + fp)) AS "precision", if(tp = 0, 0, tp / (tp + fn)) AS recall,
    if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1"""


def build_sweep_sql(labeled_sql: str, group_keys: str = "") -> str:
    """Build SQL that evaluates the 18 threshold settings on scored rows with a ``truth`` column.

    ``group_keys`` lists additional grouping columns, each followed by a comma.
    """
    return f"""
    SELECT {group_keys} z_thresh, budget_thresh, other_ratio_thresh, {_METRICS}
    FROM (
        SELECT *, abs(z_score) > z_thresh OR budget_utilization > budget_thresh
            OR other_rows / month_rows > other_ratio_thresh AS predicted
        FROM (
            FROM unnest([2.5, 3, 3.5]::DOUBLE[]) z(z_thresh), unnest([1, 1.1]::DOUBLE[]) b(budget_thresh),
                unnest([0.2, 0.3, 0.4]::DOUBLE[]) o(other_ratio_thresh))
        LEFT JOIN ({labeled_sql}) ON true)
    GROUP BY {group_keys} z_thresh, budget_thresh, other_ratio_thresh"""


ANOMALY_FLAGS = f"""
SELECT seq, {common.TRANSACTION_COLUMNS}, z_score, budget_utilization, {common.SIGNAL_COLUMNS}, any_anomaly FROM ({SCORED_LEDGER})"""

ANOMALY_FLAGS_MAJORITY = f"""
SELECT *, spike_anomaly::INT + budget_anomaly::INT + other_anomaly::INT AS votes, votes >= 2 AS any_anomaly
FROM (
    SELECT seq, account_id, abs(z_score) > 1.5 AS spike_anomaly, budget_anomaly, other_anomaly
    FROM ({SCORED_LEDGER}))"""

SPIKE_PRIOR_ROWS = f"""
SELECT seq, account_id, category, amount::DOUBLE AS amount, n::INT AS prior_rows, mean AS prior_mean,
    std AS prior_std, z_score, coalesce(abs(z_score) > 3, false) AS spike_anomaly
FROM ({common.with_sample_statistics("FROM ledger_entries", "txn_date, seq", "5 PRECEDING AND 1 PRECEDING")})"""

ANOMALY_NOTICES = f"""
WITH flags AS MATERIALIZED ({SCORED_LEDGER})
SELECT seq, account_id, 'spike_anomaly' AS flag,
    'Spike anomaly detected in ' || category || ' on ' || txn_date AS notice
FROM flags WHERE spike_anomaly
UNION ALL
SELECT seq, account_id, 'budget_anomaly', 'Budget exceeded in ' || category || ' for ' || month_label
FROM flags WHERE budget_anomaly
UNION ALL
SELECT seq, account_id, 'other_anomaly', 'Other anomaly in ' || category || ' on ' || txn_date
FROM flags WHERE other_anomaly"""

MONTHLY_ANOMALY_COUNTS = f"""
SELECT account_id, date_trunc('month', txn_date)::DATE AS month_start, count(*) AS total_transactions,
    count(*) FILTER (any_anomaly) AS anomalies, count(*) FILTER (NOT any_anomaly) AS normal
FROM ({SCORED_LEDGER}) GROUP BY ALL"""

BILLING_CYCLE_REPORT = f"""
SELECT account_id, {common.CYCLE_START} AS cycle_start, category, count(*) AS txn_count,
    sum(amount)::DOUBLE AS net_amount, (sum(amount) FILTER (any_anomaly))::DOUBLE AS anomalous_amount
FROM ({SCORED_LEDGER}) GROUP BY ALL"""

DETECTION_METRICS = f"""
SELECT account_id, combine_logic, {_METRICS}
FROM (
    SELECT *, spike_anomaly::INT + budget_anomaly::INT + other_anomaly::INT >= needed AS predicted
    FROM ({_LABELED_ROWS}), (VALUES ('any', 1), ('majority', 2)) ways(combine_logic, needed))
GROUP BY account_id, combine_logic"""

THRESHOLD_SWEEP_AGREEMENT = build_sweep_sql(
    f"SELECT *, any_anomaly AS truth FROM ({SCORED_LEDGER})"
)

THRESHOLD_SWEEP_RANKED = f"""
SELECT (row_number() OVER (ORDER BY f1 DESC, z_thresh, budget_thresh, other_ratio_thresh))::INT AS setting_rank, *
FROM ({build_sweep_sql(_LABELED_ROWS)})"""
