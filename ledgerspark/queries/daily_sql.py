"""DuckDB reference SQL for the daily incremental load queries."""

from ledgerspark.queries import common_sql as common
from ledgerspark.queries.alerts_sql import ALERT_TRANSACTIONS, UNSEEN_ALERTS
from ledgerspark.queries.anomalies_sql import build_sweep_sql
from ledgerspark.queries.publishing_sql import LATEST_RECORDS, LEDGER_RECORDS
from ledgerspark.queries.statements_sql import CLASSIFIED_TRANSACTIONS

_AFTER_MERGE = common.merge_and_score(common.NEW_MASTER_ROWS)
_BEFORE_MERGE = common.merge_and_score(f"{common.NEW_MASTER_ROWS} AND false")

LEDGER_DAILY_SCORING = (
    f"SELECT source_tag, row_id, {common.SCORED_COLUMNS} FROM ({_AFTER_MERGE})"
)

NEW_ANOMALIES = f"""
SELECT row_id AS alert_seq, {common.TRANSACTION_COLUMNS}, budget_utilization, other_ratio, z_score, {common.SIGNAL_COLUMNS}
FROM ({_AFTER_MERGE}) WHERE source_tag = 'new' AND any_anomaly"""

SOURCE_COUNTS = f"""
SELECT account_id, source_tag, count(*) AS row_count, count(*) FILTER (any_anomaly) AS flagged_count,
    (sum(count(*)) OVER (PARTITION BY account_id))::BIGINT AS account_rows
FROM ({_AFTER_MERGE}) GROUP BY account_id, source_tag"""

FLAG_CHANGES_AFTER_MERGE = f"""
SELECT row_id AS seq, a.account_id, a.txn_date, a.category,
    b.budget_anomaly AS budget_before, a.budget_anomaly AS budget_after,
    b.other_anomaly AS other_before, a.other_anomaly AS other_after,
    b.any_anomaly AS any_before, a.any_anomaly AS any_after
FROM ({_BEFORE_MERGE}) b JOIN ({_AFTER_MERGE}) a USING (batch, row_id)
WHERE budget_before <> budget_after OR other_before <> other_after OR any_before <> any_after"""

ANOMALY_LOG_MERGE = f"""
SELECT load_no, row_id, {common.TRANSACTION_COLUMNS}, {common.SIGNAL_COLUMNS}
FROM (
    SELECT 1 AS load_no, seq AS row_id, * FROM ({common.SCORED_LEDGER})
    UNION ALL BY NAME
    SELECT 2 AS load_no, * FROM ({_AFTER_MERGE}))
WHERE source_tag = 'new' AND any_anomaly
QUALIFY row_number() OVER (PARTITION BY {common.EXACT_DEDUP_KEY}, category ORDER BY load_no DESC, row_id DESC) = 1"""

# Point-in-time snapshots of each account's merged ledger, one per day on which it received email.
_DAILY_STATES = f"""
WITH incoming AS MATERIALIZED (SELECT *, landed_at::DATE AS landed FROM ({UNSEEN_ALERTS}))
SELECT * FROM (
    SELECT 0 AS batch, seq AS row_id, * FROM ledger_entries UNION ALL BY NAME FROM incoming
) JOIN (SELECT DISTINCT account_id, landed AS run_day FROM incoming) USING (account_id)
WHERE landed IS NULL OR landed <= run_day
QUALIFY row_number() OVER (PARTITION BY run_day, {common.EXACT_DEDUP_KEY} ORDER BY batch DESC, row_id DESC) = 1"""

ANOMALY_LOG_REPLAY = f"""
SELECT message_id, run_day, {common.TRANSACTION_COLUMNS}, budget_utilization, other_ratio, {common.SIGNAL_COLUMNS}
FROM ({common.scored(_DAILY_STATES, "batch, row_id", account="account_id, run_day")})
WHERE landed = run_day AND any_anomaly"""

DAILY_ALERT_RUN = f"""
SELECT row_id AS message_id, {common.SCORED_COLUMNS}, NOT EXISTS (
    FROM ({LATEST_RECORDS}) f
    WHERE f.account_id = s.account_id AND f.month_key = s.month_key AND f.txn_date = s.txn_date
        AND f.amount = s.amount::DOUBLE AND coalesce(f.merchant_clean, '') = coalesce(s.merchant_clean, '')
) AS is_added
FROM ({common.merge_and_score(UNSEEN_ALERTS)}) s WHERE source_tag = 'new'"""

DAILY_RUN_RESUME = f"""
WITH final_ledger AS MATERIALIZED (
    {common.merge_and_score(f"({common.NEW_MASTER_ROWS}) UNION ALL BY NAME ({UNSEEN_ALERTS})")}),
published AS (
    SELECT month_key, {common.TRANSACTION_COLUMNS} FROM final_ledger WHERE source_tag = 'new'
    UNION ALL
    SELECT month_key, {common.TRANSACTION_COLUMNS} FROM ({LEDGER_RECORDS}) WHERE source_tag = 'new'),
files AS (
    SELECT account_id, month_key, count(*) AS file_records
    FROM (
        SELECT DISTINCT month_key, {common.EXACT_DEDUP_KEY}
        FROM (FROM published UNION ALL SELECT month_key, {common.TRANSACTION_COLUMNS} FROM ({LATEST_RECORDS})))
    SEMI JOIN published USING (account_id, month_key) GROUP BY ALL)
SELECT account_id, month_key, count(*) AS ledger_rows, sum(amount)::DOUBLE AS net_amount,
    count(*) FILTER (any_anomaly) AS flagged_rows, file_records
FROM final_ledger JOIN files USING (account_id, month_key) GROUP BY ALL"""

DAILY_RUN_EVALUATION = f"""
WITH scored AS MATERIALIZED ({common.merge_and_score(UNSEEN_ALERTS)})
FROM ({build_sweep_sql("SELECT *, any_anomaly AS truth FROM scored", "account_id,")}) JOIN (
    SELECT account_id, count(DISTINCT month_key) AS active_months,
        count(DISTINCT month_key) FILTER (any_anomaly) AS flagged_months,
        count(*) FILTER (any_anomaly) AS anomalies, count(*) FILTER (NOT any_anomaly) AS normal
    FROM scored GROUP BY account_id
) USING (account_id)"""

_DEDUPLICATED_ALERTS = f"""
FROM ({ALERT_TRANSACTIONS}) QUALIFY row_number() OVER (PARTITION BY {common.NORMALIZED_DEDUP_KEY} ORDER BY message_id) = 1"""

_EXPORTS_AND_ALERTS = f"""
FROM (
    SELECT *, 'historical' AS source_tag, txn_date AS export_day, line_id AS row_id FROM ({CLASSIFIED_TRANSACTIONS})
    UNION ALL BY NAME
    SELECT *, 'new' AS source_tag, message_id AS row_id FROM ({_DEDUPLICATED_ALERTS}))
QUALIFY row_number() OVER (PARTITION BY {common.EXACT_DEDUP_KEY} ORDER BY source_tag DESC, row_id DESC) = 1"""

LEDGER_BOOTSTRAP = f"""
SELECT account_id, month_key,
    (row_number() OVER (PARTITION BY account_id, month_key ORDER BY source_tag, export_day, row_id))::INT AS record_no,
    source_tag, {common.SCORED_COLUMNS.replace("account_id, ", "").replace("month_label, ", "")}
FROM ({common.scored(_EXPORTS_AND_ALERTS, "source_tag, export_day, row_id", "least(c, 0)")})"""
