"""DuckDB reference SQL for the email alert queries."""

from ledgerspark.defaults import ALERT_PATTERN, BANK_SENDER
from ledgerspark.queries import common_sql as common

_PATTERN = ALERT_PATTERN.replace("'", "''")

_BODY_TEXTS = f"""
SELECT *, coalesce(contains(lower(sender), '{BANK_SENDER}'), false) AS from_bank,
    if(from_bank, if(body_text <> '', body_text, body_html), NULL) AS body,
    regexp_matches(body, '^{common.WHITESPACE_PATTERN}*<') AS had_markup,
    regexp_replace(body, '(?is)<!--.*?-->|<script.*?</script>|<style.*?</style>', '', 'g')
        .regexp_replace('<[^>]*>', '', 'g').replace('&nbsp;', chr(160)).replace('&#39;', '''').replace('&quot;', '"')
        .replace('&gt;', '>').replace('&lt;', '<').replace('&amp;', '&') AS visible,
    trim(regexp_replace(if(had_markup, visible, body), '{common.WHITESPACE_PATTERN}+', ' ', 'g'), ' ') AS plain_text
FROM (SELECT DISTINCT * FROM alert_messages)"""

_PARSED_ALERTS = rf"""
SELECT *, regexp_matches(plain_text, '{_PATTERN}') AS has_match,
    try_strptime(regexp_extract(date_header, '\b[0-9]{{1,2}} [A-Za-z]{{3}} [0-9]{{4}}\b'),
        '%d %b %Y')::DATE AS txn_date,
    trim(regexp_extract(plain_text, '{_PATTERN}', 2), ' ') AS merchant,
    -TRY_CAST(regexp_extract(plain_text, '{_PATTERN}', 1) AS DECIMAL(18, 2)) AS amount
FROM ({_BODY_TEXTS})"""

_PURCHASES = f"""
SELECT message_id, account_id, uid, landed_at, txn_date, merchant, amount
FROM ({_PARSED_ALERTS}) WHERE has_match AND txn_date IS NOT NULL"""

ALERT_TRANSACTIONS = common.classified(_PURCHASES)

_MASTER_AND_FETCHED = f"""
SELECT 1 AS batch, alert_seq AS row_id, * FROM alert_master
UNION ALL BY NAME
SELECT 2 AS batch, message_id AS row_id, 'new' AS source_tag, * FROM ({ALERT_TRANSACTIONS})"""

_MERGED_MASTER = f"""
FROM ({_MASTER_AND_FETCHED}) QUALIFY row_number() OVER (PARTITION BY {common.NORMALIZED_DEDUP_KEY} ORDER BY batch, row_id) = 1"""

UNSEEN_ALERTS = f"FROM ({_MERGED_MASTER}) WHERE batch = 2"

ALERT_BODY_TEXT = f"SELECT message_id, account_id, had_markup, plain_text FROM ({_BODY_TEXTS}) WHERE body IS NOT NULL"

ALERT_EXTRACT = f"SELECT * EXCLUDE (landed_at) REPLACE (amount::DOUBLE AS amount) FROM ({_PURCHASES})"

ALERT_REJECTS = rf"""
SELECT message_id, account_id,
    CASE WHEN NOT from_bank THEN 'other_sender' WHEN body IS NULL THEN 'no_body'
        WHEN NOT has_match THEN 'no_match' ELSE 'bad_date' END AS reason,
    coalesce(regexp_matches(plain_text, '\$[0-9]'), false) AS mentions_amount
FROM ({_PARSED_ALERTS}) WHERE (has_match AND txn_date IS NOT NULL) IS NOT TRUE"""

ALERT_FETCH_MERGE = f"""
SELECT if(batch = 1, 'historical', 'new') AS source_tag, row_id, {common.TRANSACTION_COLUMNS} FROM ({_MERGED_MASTER})"""

ALERT_MASTER_APPEND = f"""
SELECT account_id, if(source_tag <> '', source_tag, 'untagged') AS source_tag, count(*) AS txn_count,
    sum(amount)::DOUBLE AS net_amount, min(txn_date) AS min_date, max(txn_date) AS max_date
FROM ({_MASTER_AND_FETCHED}) GROUP BY ALL"""
