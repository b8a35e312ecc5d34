"""DuckDB reference SQL that computes the final output of each streaming query in a single batch."""

from ledgerspark.queries import common_sql as common
from ledgerspark.queries.alerts_sql import ALERT_TRANSACTIONS, UNSEEN_ALERTS
from ledgerspark.queries.publishing_sql import LATEST_RECORDS, MONTH_FILES_PUBLISH
from ledgerspark.queries.reports_sql import VALIDATED_REPLIES

_COLUMNS_IN_CENTS = "account_id, txn_date, merchant_clean, (amount * 100)::BIGINT AS amount_cents, category"

STREAM_ALERT_TRANSACTIONS = (
    f"SELECT message_id, {common.TRANSACTION_COLUMNS} FROM ({ALERT_TRANSACTIONS})"
)

STREAM_ALERT_DEDUP = f"SELECT {_COLUMNS_IN_CENTS} FROM ({UNSEEN_ALERTS})"

STREAM_RECENT_ALERT_DEDUP = f"""
SELECT DISTINCT {_COLUMNS_IN_CENTS} FROM ({ALERT_TRANSACTIONS}) WHERE landed_at::DATE - txn_date <= 7"""

STREAM_LEDGER_RESCORE = f"""
SELECT if(batch = 0, 'ledger', 'alert') AS origin, row_id, {common.SCORED_COLUMNS}
FROM ({common.merge_and_score(UNSEEN_ALERTS)}) QUALIFY max(batch) OVER (PARTITION BY account_id) > 0"""

STREAM_MONTH_PUBLISH = f"""
SELECT account_id, month_key, count(*) AS record_count, count(*) FILTER (is_added) AS added_count,
    sum(amount::DECIMAL(30, 6))::DOUBLE AS net_amount
FROM ({MONTH_FILES_PUBLISH}) GROUP BY account_id, month_key"""

STREAM_INDEX_UPKEEP = f"""
WITH touched AS MATERIALIZED ({MONTH_FILES_PUBLISH})
SELECT account_id, month_key, count(*) AS published_records, count(*) AS indexed_records,
    count(DISTINCT concat_ws(' ', month_key, merchant_clean, category)) AS vectors, 0::BIGINT AS unsearchable_records,
    'current' AS status
FROM (FROM touched UNION ALL BY NAME FROM ({LATEST_RECORDS}) ANTI JOIN touched USING (account_id, month_key))
GROUP BY account_id, month_key"""

STREAM_BUDGET_MONITOR = f"""
SELECT account_id, date_trunc('month', txn_date)::DATE AS month_start, category, count(*) AS txn_count,
    sum(amount)::DOUBLE AS monthly_spend, budget, budget_utilization, budget_anomaly
FROM ({common.SCORED_LEDGER}) GROUP BY ALL"""

STREAM_SUMMARY_UPSERT = f"""
SELECT account_id, month_key, reply_id, summary ->> 'month' AS stated_month,
    (summary ->> 'total_spend')::DOUBLE AS total_spend,
    coalesce(array_to_string([entry ->> 'category' FOR entry IN entries], '|'), '') AS categories,
    summary ->> 'recommendations' AS recommendations
FROM (
    FROM ({VALIDATED_REPLIES}) WHERE status = 'valid'
    QUALIFY reply_id = max(reply_id) OVER (PARTITION BY account_id, month_key))"""
