"""DuckDB reference SQL for the month file queries."""

from ledgerspark.queries import common_sql as common

READABLE_FILES = r"""
FROM (
    SELECT *, file_name[:7] AS month_key, json_extract(parsed, '$[*]') AS records
    FROM (SELECT *, if(json_valid(file_text), file_text, NULL) AS parsed FROM month_files)
    WHERE regexp_full_match(file_name, '[0-9]{4}-[0-9]{2}\.json') AND json_type(parsed) = 'ARRAY')
WHERE len([record FOR record IN records IF json_type(record) IS DISTINCT FROM 'OBJECT']) = 0"""


def _json_string_field(field: str) -> str:
    return f"if(json_type(record, '{field}') = 'VARCHAR', record ->> '{field}', NULL)"


MONTH_RECORDS_SCAN = f"""
SELECT file_id, record_no::INT AS record_no, account_id, month_key,
    TRY_CAST(regexp_extract(record ->> 'date', '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AS DATE) AS txn_date,
    {_json_string_field("merchant_clean")} AS merchant_clean,
    if(json_type(record, 'amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), record ->> 'amount', NULL)::DOUBLE AS amount,
    {_json_string_field("category")} AS category, {_json_string_field("source")} AS source_tag
FROM (SELECT *, unnest(records) AS record, generate_subscripts(records, 1) AS record_no FROM ({READABLE_FILES}))"""

_IS_LATEST = (
    "file_id IN (SELECT max(file_id) FROM month_files GROUP BY account_id, file_name)"
)
LATEST_RECORDS = f"FROM ({MONTH_RECORDS_SCAN}) WHERE {_IS_LATEST}"

MONTH_DOCUMENTS_SCAN = f"""
SELECT file_id, account_id, month_key, file_text AS doc_text, length(file_text) AS char_count,
    len(records) AS record_count
FROM ({READABLE_FILES})"""

LEDGER_RECORDS = """
SELECT * REPLACE (trim(merchant_clean, ' ') AS merchant_clean, amount::DOUBLE AS amount),
    strftime(txn_date, '%Y-%m') AS month_key
FROM ledger_entries WHERE txn_date IS NOT NULL"""

MONTH_FILES_DRIFT = f"""
WITH transactions AS (
    SELECT account_id, month_key, bool_or(file_id IS NOT NULL) AS in_file, bool_or(seq IS NOT NULL) AS in_ledger
    FROM (({LATEST_RECORDS}) UNION ALL BY NAME ({LEDGER_RECORDS}))
    GROUP BY account_id, month_key, txn_date, amount, trim(coalesce(merchant_clean, ''), ' '))
SELECT account_id, month_key, count(*) FILTER (in_file AND in_ledger) AS shared_keys,
    count(*) FILTER (NOT in_file) AS missing_keys, count(*) FILTER (NOT in_ledger) AS extra_keys,
    missing_keys + extra_keys > 0 AS is_stale
FROM ({READABLE_FILES}) LEFT JOIN transactions USING (account_id, month_key)
WHERE {_IS_LATEST} GROUP BY account_id, month_key"""

MONTH_FILES_PUBLISH = f"""
WITH unpublished AS (SELECT *, true AS is_added, seq AS place FROM ({LEDGER_RECORDS}) WHERE source_tag = 'new'),
published AS (
    SELECT *, false AS is_added, record_no AS place
    FROM ({LATEST_RECORDS}) SEMI JOIN unpublished USING (account_id, month_key)),
kept AS (
    FROM (FROM published UNION ALL BY NAME FROM unpublished)
    QUALIFY row_number() OVER (PARTITION BY month_key, {common.EXACT_DEDUP_KEY} ORDER BY is_added, place) = 1)
SELECT account_id, month_key,
    (row_number() OVER (PARTITION BY account_id, month_key ORDER BY is_added, place))::INT AS record_no,
    txn_date, merchant_clean, amount, category, is_added
FROM kept"""

MONTH_FILES_REBUILD = f"""
SELECT account_id, month_key, count(*) AS record_count, sum(amount)::DOUBLE AS net_amount,
    count(*) FILTER (any_anomaly) AS flagged_count, arg_min(txn_date, seq) AS first_date,
    arg_max(txn_date, seq) AS last_date
FROM ({common.SCORED_LEDGER}) GROUP BY account_id, month_key"""

MONTH_FILES_REFRESH = f"""
FROM ({MONTH_FILES_REBUILD}) SEMI JOIN (FROM ({MONTH_FILES_DRIFT}) WHERE is_stale) USING (account_id, month_key)"""
