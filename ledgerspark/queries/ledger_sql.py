"""DuckDB reference SQL for the ledger queries."""

from ledgerspark.queries import common_sql as common

_UPPER_NAME = "upper(replace(coalesce(merchant_clean, ''), 'ß', 'SS'))"
_DETAIL_COLUMNS = "txn_date, merchant_clean, amount::DOUBLE AS amount, category"

LEDGER_FEATURES = f"SELECT seq, {common.TRANSACTION_COLUMNS}, {common.FEATURE_COLUMNS} FROM ({common.SCORED_LEDGER})"

BUDGET_BREACH_DAY = """
SELECT account_id, month_start, category, seq, txn_date AS breach_date, running::DOUBLE AS running_spend,
    allowed::DOUBLE AS budget, rows_after, month_spend
FROM (
    SELECT *, coalesce(budget, 0) AS allowed, sum(amount) OVER (cell ORDER BY txn_date, seq) AS running,
        count(*) OVER (cell ORDER BY txn_date DESC, seq DESC) - 1 AS rows_after,
        (sum(amount) OVER cell)::DOUBLE AS month_spend
    FROM (SELECT *, date_trunc('month', txn_date)::DATE AS month_start FROM ledger_entries WHERE txn_date IS NOT NULL)
    LEFT JOIN budgets USING (category)
    WINDOW cell AS (PARTITION BY account_id, month_start, category))
WHERE abs(running) > allowed
QUALIFY row_number() OVER (PARTITION BY account_id, month_start, category ORDER BY txn_date, seq) = 1"""

CATEGORY_COUNTS = """
SELECT account_id, category, count(*) AS txn_count,
    (row_number() OVER (PARTITION BY account_id ORDER BY count(*) DESC, category))::INT AS category_rank
FROM ledger_entries GROUP BY account_id, category"""

CATEGORY_RULE_HITS = f"""
WITH matches AS (
    SELECT priority, priority = min(priority) OVER (PARTITION BY seq) AS has_won
    FROM ledger_entries JOIN category_rules ON contains({_UPPER_NAME}, keyword))
SELECT priority, keyword, category, count(has_won) AS matched_rows, count(*) FILTER (has_won) AS won_rows,
    count(*) FILTER (NOT has_won) AS shadowed_rows
FROM category_rules LEFT JOIN matches USING (priority) GROUP BY ALL"""

LEDGER_RECATEGORIZE = f"""
FROM (
    SELECT seq, account_id, merchant_clean, amount::DOUBLE AS amount, category AS old_category,
        {common.category_from_rules(_UPPER_NAME)} AS new_category
    FROM ledger_entries)
WHERE old_category <> new_category"""

UNCATEGORIZED_MERCHANTS_TOP = f"""
SELECT account_id, (row_number() OVER (PARTITION BY account_id ORDER BY count(*) DESC, name))::INT AS merchant_rank,
    name AS merchant_clean, count(*) AS txn_count, sum(amount)::DOUBLE AS net_amount
FROM (SELECT account_id, amount, trim({_UPPER_NAME}, ' ') AS name FROM ledger_entries WHERE category = 'Other')
WHERE name <> '' GROUP BY account_id, name QUALIFY merchant_rank <= 10"""

LEDGER_PREVIEW = f"""
SELECT account_id, 'head' AS list_name,
    (row_number() OVER (PARTITION BY account_id ORDER BY txn_date, seq))::INT AS row_no, seq, {_DETAIL_COLUMNS}
FROM ledger_entries WHERE txn_date IS NOT NULL QUALIFY row_no <= 10
UNION ALL
SELECT account_id, 'tail', (row_number() OVER (PARTITION BY account_id ORDER BY seq))::INT, seq, {_DETAIL_COLUMNS}
FROM (FROM ledger_entries QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY seq DESC) <= 5)"""

LEDGER_MERGE_KEEP_LAST = f"""
SELECT account_id, row_number() OVER (PARTITION BY account_id ORDER BY batch, row_id) AS row_no,
    source_tag, row_id, {_DETAIL_COLUMNS}
FROM ({common.merged(common.NEW_MASTER_ROWS)})"""

TRANSACTION_FINGERPRINTS = f"""
SELECT seq, account_id,
    sha256(concat(account_id, '|', txn_date, '|', (amount::DECIMAL(30, 2) * 100)::BIGINT, '|',
        lower(trim(merchant_clean, ' ')))) AS fingerprint,
    count(*) OVER same AS copies, min(seq) OVER same AS first_seq, seq <> first_seq AS is_repeat
FROM ledger_entries WINDOW same AS (PARTITION BY {common.NORMALIZED_DEDUP_KEY})"""

CYCLE_TREND_PROFILE = f"""
SELECT account_id, category, count(*) AS cycle_count, avg(net)::DOUBLE AS mean_amount, stddev_samp(net) AS std_amount,
    if(count(*) > 1, regr_slope(net, datediff('month', DATE '2020-01-15', opened)), NULL) AS slope,
    first(opened ORDER BY abs(net) DESC, opened) AS peak_cycle
FROM (
    SELECT account_id, category, {common.CYCLE_START} AS opened, sum(amount) AS net
    FROM ledger_entries WHERE txn_date IS NOT NULL GROUP BY ALL)
GROUP BY account_id, category"""
