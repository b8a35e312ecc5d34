"""DuckDB reference SQL for the summary and model reply queries."""

from ledgerspark.queries import common_sql as common

_CATEGORIES = f"""
SELECT *, cents / 100 AS monthly_spend, {common.ANOMALY_REASONS} AS anomalies,
    if(budget_c = 0, if(cents = 0, 0, 100),
        {common.divide_half_even("10000 * (abs(cents) - budget_c)", "nullif(budget_c, 0)")} / 100) AS overspend_percent
FROM (
    SELECT account_id, month_key, category, budget, budget_c, sum(c) AS cents,
        bool_or(spike_anomaly) AS spike_anomaly, bool_or(budget_anomaly) AS budget_anomaly,
        bool_or(other_anomaly) AS other_anomaly,
        last(rolling_mean ORDER BY txn_date, seq) AS rolling_mean,
        last(rolling_std ORDER BY txn_date, seq) AS rolling_std
    FROM ({common.SCORED_LEDGER}) GROUP BY ALL)"""

CATEGORY_SUMMARY = f"""
SELECT account_id, month_key, category, monthly_spend, budget, overspend_percent, anomalies, rolling_mean, rolling_std
FROM ({_CATEGORIES})"""

OVERALL_SUMMARY = f"""
SELECT account_id, category, count(*) AS active_months, sum(cents) / 100 AS net_spend,
    net_spend / active_months AS mean_monthly_spend, count(*) FILTER (budget_anomaly) AS over_budget_months,
    count(*) FILTER (anomalies <> '') AS flagged_months,
    first(month_key ORDER BY abs(cents) DESC, month_key) AS peak_month,
    first(overspend_percent ORDER BY abs(cents) DESC, month_key) AS peak_overspend_percent
FROM ({_CATEGORIES}) GROUP BY account_id, category"""


def _is_json_number(json_expr: str, field: str) -> str:
    is_quoted_decimal = f"regexp_full_match(json_extract_string({json_expr}, '{field}'), '{common.DECIMAL_PATTERN}')"
    return f"(json_type({json_expr}, '{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR {is_quoted_decimal})"


_ENTRY_NUMERIC_FIELDS = (
    "monthly_spend",
    "budget",
    "overspend_percent",
    "rolling_mean",
    "rolling_std",
)
_IS_VALID_ENTRY = f"""json_type(entry, 'category') = 'VARCHAR' AND json_type(entry, 'anomalies') = 'ARRAY'
    AND list_has_all(['VARCHAR'], json_type(entry, '$.anomalies[*]'))
    AND {" AND ".join(_is_json_number("entry", field) for field in _ENTRY_NUMERIC_FIELDS)}"""

VALIDATED_REPLIES = f"""
SELECT *, CASE WHEN json_type(summary) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
    WHEN json_type(summary, 'month') = 'VARCHAR' AND json_type(summary, 'recommendations') = 'VARCHAR'
        AND {_is_json_number("summary", "total_spend")} AND json_type(summary, 'categories') = 'ARRAY'
        AND len([entry FOR entry IN entries IF {_IS_VALID_ENTRY}]) = len(entries) THEN 'valid'
    ELSE 'bad_schema' END AS status
FROM (
    SELECT *, string_split(reply_text, '```') AS pieces,
        if(len(pieces) >= 3, regexp_replace(pieces[2], '^json', ''), reply_text) AS payload,
        if(json_valid(payload), payload, NULL) AS summary, json_extract(summary, '$.categories[*]') AS entries
    FROM summary_replies)"""

SUMMARY_REPLY_LOAD = f"""
SELECT reply_id, account_id, month_key, status,
    if(status = 'valid', summary ->> 'total_spend', NULL)::DOUBLE AS total_spend,
    if(status = 'valid', len(entries), NULL)::INT AS category_count,
    status = 'valid' AND reply_id = max(reply_id) OVER (PARTITION BY account_id, month_key, status) AS is_saved
FROM ({VALIDATED_REPLIES})"""

SUMMARY_REPLY_AUDIT = f"""
SELECT e.*,
    if(stated_budget = 0, if(stated_spend = 0, 0, 100),
        100 * (abs(stated_spend) - stated_budget) / stated_budget) AS expected_percent,
    abs(stated_percent - expected_percent) < 0.006 AS percent_ok,
    coalesce(budget::DOUBLE = stated_budget, false) AS budget_ok
FROM (
    SELECT reply_id, entry_no::INT AS entry_no, account_id, entry ->> 'category' AS category,
        (entry ->> 'monthly_spend')::DOUBLE AS stated_spend, (entry ->> 'budget')::DOUBLE AS stated_budget,
        (entry ->> 'overspend_percent')::DOUBLE AS stated_percent
    FROM (
        SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no
        FROM ({VALIDATED_REPLIES}) WHERE status = 'valid')) e
LEFT JOIN budgets USING (category)"""

SUMMARY_REPLY_RECONCILE = f"""
WITH saved AS (SELECT reply_id, account_id, month_key FROM ({SUMMARY_REPLY_LOAD}) WHERE is_saved),
stated AS (SELECT reply_id, category, sum(stated_spend) AS stated_spend FROM ({SUMMARY_REPLY_AUDIT}) GROUP BY ALL),
booked AS (
    SELECT reply_id, category, sum(amount)::DOUBLE AS ledger_spend
    FROM saved JOIN ledger_entries USING (account_id) WHERE strftime(txn_date, '%Y-%m') = month_key GROUP BY ALL)
SELECT reply_id, account_id, month_key, category, stated_spend, ledger_spend,
    CASE WHEN stated_spend IS NULL THEN 'omitted' WHEN ledger_spend IS NULL THEN 'invented'
        WHEN abs(stated_spend - ledger_spend) < 0.005 THEN 'agrees' ELSE 'differs' END AS finding
FROM stated FULL JOIN booked USING (reply_id, category) JOIN saved USING (reply_id)"""
