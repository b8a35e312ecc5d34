"""DuckDB reference SQL for the statement queries."""

from ledgerspark.queries import common_sql as common

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_CSV_RECORD_PATTERN = ",".join([_CSV_FIELD_PATTERN] * 5)
_FIELD_NAMES = ("date_text", "merchant", "debit", "credit", "card_no")
_UNQUOTED_FIELDS = ", ".join(
    f"""nullif(if(starts_with(f.{name}, '"'), replace(f.{name}[2:-2], '""', '"'), f.{name}), '') AS {name}"""
    for name in _FIELD_NAMES
)


def _parse_amount(field: str) -> str:
    trimmed = f"trim({field}, ' ')"
    return f"if(regexp_full_match({trimmed}, '{common.DECIMAL_PATTERN}'), TRY_CAST({trimmed} AS DECIMAL(18, 2)), NULL)"


_PARSED_LINES = f"""
SELECT *, if(regexp_matches(date_text, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( |$)'),
        TRY_CAST(date_text[:10] AS DATE), NULL) AS txn_date,
    coalesce(skipped, if(date_text IS NOT NULL AND txn_date IS NULL, 'bad_date', 'ok')) AS status
FROM (
    SELECT *, {_UNQUOTED_FIELDS} FROM (
        SELECT *,
            CASE WHEN coalesce(line_text, '') = '' THEN 'blank'
                WHEN line_no = 1 AND has_header THEN 'header'
                WHEN NOT regexp_full_match(line_text, '{_CSV_RECORD_PATTERN}') THEN 'malformed' END AS skipped,
            regexp_extract(if(skipped IS NULL, line_text, NULL), '^{_CSV_RECORD_PATTERN}$', {list(_FIELD_NAMES)}) AS f
        FROM statement_lines))"""

_RAW_TRANSACTIONS = f"""
SELECT line_id, account_id, txn_date, merchant,
    (coalesce({_parse_amount("credit")}, 0) - coalesce({_parse_amount("debit")}, 0))::DECIMAL(18, 2) AS amount
FROM ({_PARSED_LINES})
QUALIFY status = 'ok' AND NOT bool_or(status IN ('malformed', 'bad_date')) OVER (PARTITION BY account_id, file_name)"""

CLASSIFIED_TRANSACTIONS = common.classified(_RAW_TRANSACTIONS)
_SCORED_TRANSACTIONS = common.scored(CLASSIFIED_TRANSACTIONS, "txn_date, line_id")

STATEMENT_LINE_SCAN = f"SELECT line_id, account_id, status, {', '.join(_FIELD_NAMES)} FROM ({_PARSED_LINES})"

STATEMENT_FILE_AUDIT = f"""
SELECT account_id, file_name,
    count(*) FILTER (status = 'ok') AS ok_lines,
    count(*) FILTER (status IN ('malformed', 'bad_date')) AS bad_lines,
    min(line_no) FILTER (status IN ('malformed', 'bad_date')) AS first_bad_line_no,
    bad_lines = 0 AS is_accepted,
    count(*) FILTER (status = 'ok' AND txn_date IS NULL) AS undated_lines,
    count(*) FILTER (status = 'ok' AND (trim(debit, ' ') <> '' AND {_parse_amount("debit")} IS NULL
        OR trim(credit, ' ') <> '' AND {_parse_amount("credit")} IS NULL)) AS lost_amount_lines,
    min(txn_date) FILTER (status = 'ok') AS min_date,
    max(txn_date) FILTER (status = 'ok') AS max_date
FROM ({_PARSED_LINES}) GROUP BY account_id, file_name"""

STATEMENT_INGEST = (
    f"SELECT * REPLACE (amount::DOUBLE AS amount) FROM ({_RAW_TRANSACTIONS})"
)

STATEMENT_CLASSIFY = (
    f"SELECT line_id, {common.TRANSACTION_COLUMNS} FROM ({CLASSIFIED_TRANSACTIONS})"
)

STATEMENT_BACKFILL = f"SELECT line_id, {common.TRANSACTION_COLUMNS}, {common.FEATURE_COLUMNS} FROM ({_SCORED_TRANSACTIONS})"

FLAGGED_TRANSACTIONS = f"""
SELECT line_id, {common.TRANSACTION_COLUMNS}, {common.ANOMALY_REASONS} AS reasons FROM ({_SCORED_TRANSACTIONS}) WHERE any_anomaly"""

STATEMENT_LEDGER_UPSERT = f"""
SELECT account_id, count(*) FILTER (oldest = 1) AS inserted, count(*) FILTER (oldest < newest) AS updated,
    count(*) FILTER (newest = 0) AS unchanged, (sum(copies) - count(*))::BIGINT AS dropped_rows,
    sum(amount)::DOUBLE AS net_amount
FROM (
    SELECT account_id, amount, min(batch) AS oldest, max(batch) AS newest, count(*) AS copies
    FROM ({common.union_with_ledger(f"SELECT 1 AS batch, line_id AS row_id, * FROM ({CLASSIFIED_TRANSACTIONS})")})
    GROUP BY {common.EXACT_DEDUP_KEY})
GROUP BY account_id"""

MERCHANT_DIRECTORY = f"""
WITH transactions AS MATERIALIZED ({CLASSIFIED_TRANSACTIONS}),
favourites AS (
    SELECT merchant_clean, merchant AS top_spelling FROM transactions WHERE merchant IS NOT NULL
    GROUP BY merchant_clean, merchant
    QUALIFY row_number() OVER (PARTITION BY merchant_clean ORDER BY count(*) DESC, min(line_id)) = 1)
SELECT merchant_clean, category, count(*) AS txn_count, count(DISTINCT account_id) AS account_count,
    sum(amount)::DOUBLE AS net_amount, count(DISTINCT merchant) AS spelling_count, top_spelling
FROM transactions LEFT JOIN favourites USING (merchant_clean) GROUP BY ALL"""
