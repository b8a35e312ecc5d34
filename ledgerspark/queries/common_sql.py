"""Shared DuckDB SQL fragments for the reference queries.

They implement each rule independently of the Spark code, using plain window functions and 128-bit integers.
"""

TRANSACTION_COLUMNS = (
    "account_id, txn_date, merchant_clean, amount::DOUBLE AS amount, category"
)
FEATURE_COLUMNS = """month_label, cumulative_category_spend, monthly_spend_category, budget, budget_utilization,
    monthly_total_spend, other_ratio, rolling_mean, rolling_std, z_score"""
SIGNAL_COLUMNS = "spike_anomaly, budget_anomaly, other_anomaly"
SCORED_COLUMNS = (
    f"{TRANSACTION_COLUMNS}, {FEATURE_COLUMNS}, {SIGNAL_COLUMNS}, any_anomaly"
)

EXACT_DEDUP_KEY = "account_id, txn_date, amount, coalesce(merchant_clean, '')"
NORMALIZED_DEDUP_KEY = (
    "account_id, txn_date, amount, lower(trim(coalesce(merchant_clean, ''), ' '))"
)

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"


def divide_half_even(numerator: str, denominator: str) -> str:
    """Return SQL that divides an integer by a positive integer with half-even rounding."""
    shifted = f"(2 * abs({numerator}) + ({denominator}))"
    is_tie_above_even = f"({shifted} % (4 * ({denominator})) = 2 * ({denominator}))"
    return f"(sign({numerator}) * ({shifted} // (2 * ({denominator})) - {is_tie_above_even}::INT))"


def budget_utilization(spend_cents: str, budget_cents: str) -> str:
    """Return SQL for the ratio of absolute spend to budget."""
    return (
        divide_half_even(
            f"100 * abs({spend_cents})", f"if({budget_cents} = 0, 100, {budget_cents})"
        )
        + " / 100"
    )


def category_from_rules(merchant_expr: str) -> str:
    """Return SQL that categorizes a merchant by the first matching keyword rule, defaulting to 'Other'."""
    matching_rules = (
        f"FROM category_rules rule WHERE contains({merchant_expr}, rule.keyword)"
    )
    return f"coalesce((SELECT arg_min(rule.category, rule.priority) {matching_rules}), 'Other')"


def classified(source_sql: str) -> str:
    """Return SQL that derives ``merchant_clean`` and ``category`` from the raw ``merchant`` column."""
    return rf"""
    SELECT *, {category_from_rules("merchant_clean")} AS category FROM (
        SELECT *, trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
            upper(replace(coalesce(merchant, ''), 'ß', 'SS')),
            '[0-9]{{4,}}', '', 'g'), '{WHITESPACE_PATTERN}+[A-Z][A-Z]$', ''), '[^A-Z ]', '', 'g'), ' +', ' ', 'g')
        ) AS merchant_clean
        FROM ({source_sql}))"""


def with_sample_statistics(
    source_sql: str, order_by: str, window_frame: str, account: str = "account_id"
) -> str:
    """Return SQL that adds ``n``, ``mean``, ``std`` and ``z_score`` to dated rows over a per-category window."""
    return f"""
    SELECT *, mean_c / 100 AS mean, std_c / 100 AS std,
        {divide_half_even("100 * (c - mean_c)", "if(std_c = 0, 100, std_c)")} / 100 AS z_score
    FROM (
        SELECT *, {divide_half_even("s", "n")} AS mean_c,
            floor(sqrt((n * q - s * s) / greatest(n * (n - 1), 1)))::HUGEINT AS below,
            4 * (n * q - s * s) - greatest(n * (n - 1), 1) * (2 * below + 1) * (2 * below + 1) AS excess,
            below + (excess > 0 OR (excess = 0 AND below % 2 = 1))::INT AS std_c
        FROM (
            SELECT *, count(c) OVER recent AS n, sum(c) OVER recent AS s, sum(c * c) OVER recent AS q
            FROM (SELECT *, (amount::DECIMAL(30, 2) * 100)::HUGEINT AS c FROM ({source_sql}) WHERE txn_date IS NOT NULL)
            WINDOW recent AS (PARTITION BY {account}, category ORDER BY {order_by} ROWS BETWEEN {window_frame})))"""


def scored(
    source_sql: str, order_by: str, month_total: str = "c", account: str = "account_id"
) -> str:
    """Return SQL that adds all features and the default anomaly flags to dated rows.

    ``month_total`` is an expression over ``c``, the amount in cents, and is summed to give the monthly total.
    """
    return f"""
    SELECT *, abs(z_score) > 3 AS spike_anomaly, budget_utilization > 1 AS budget_anomaly,
        10 * other_rows > 3 * month_rows AS other_anomaly,
        spike_anomaly OR budget_anomaly OR other_anomaly AS any_anomaly
    FROM (
        SELECT * REPLACE (trim(merchant_clean, ' ') AS merchant_clean),
            strftime(txn_date, '%B %Y') AS month_label, strftime(txn_date, '%Y-%m') AS month_key,
            category_c / 100 AS monthly_spend_category, budget_c / 100 AS budget,
            {budget_utilization("category_c", "budget_c")} AS budget_utilization,
            {divide_half_even("100 * other_rows", "month_rows")} / 100 AS other_ratio,
            mean AS rolling_mean, std AS rolling_std
        FROM (
            SELECT t.*, coalesce(b.budget * 100, 0)::HUGEINT AS budget_c,
                sum(c) OVER (cell ORDER BY {order_by} ROWS UNBOUNDED PRECEDING) / 100 AS cumulative_category_spend,
                sum(c) OVER cell AS category_c,
                sum({month_total}) OVER whole_month / 100 AS monthly_total_spend,
                count(*) OVER whole_month AS month_rows,
                count(*) FILTER (t.category = 'Other') OVER whole_month AS other_rows
            FROM ({with_sample_statistics(source_sql, order_by, "4 PRECEDING AND CURRENT ROW", account)}) t
            LEFT JOIN budgets b ON b.category = t.category
            WINDOW whole_month AS (PARTITION BY {account}, date_trunc('month', txn_date)),
                cell AS (PARTITION BY {account}, date_trunc('month', txn_date), t.category)))"""


def union_with_ledger(incoming_sql: str) -> str:
    """Return SQL that unions the ledger, as ``batch`` 0, with incoming rows that have ``batch`` and ``row_id``."""
    return f"""
    SELECT 0 AS batch, seq AS row_id, account_id, txn_date, merchant_clean, amount, category FROM ledger_entries
    UNION ALL
    SELECT batch, row_id, account_id, txn_date, merchant_clean, amount, category FROM ({incoming_sql})"""


def merged(incoming_sql: str) -> str:
    """Return SQL that deduplicates ``union_with_ledger``, keeping the latest row per transaction."""
    return f"""
    SELECT *, if(batch = 0, 'historical', 'new') AS source_tag FROM ({union_with_ledger(incoming_sql)})
    QUALIFY row_number() OVER (PARTITION BY {EXACT_DEDUP_KEY} ORDER BY batch DESC, row_id DESC) = 1"""


def merge_and_score(incoming_sql: str) -> str:
    """Return SQL that scores ``merged`` in arrival order, counting only expenses in the monthly total."""
    return scored(merged(incoming_sql), "batch, row_id", "least(c, 0)")


ANOMALY_REASONS = """concat_ws(',', if(spike_anomaly, 'spike_anomaly', NULL),
    if(budget_anomaly, 'budget_anomaly', NULL), if(other_anomaly, 'other_anomaly', NULL))"""

SCORED_LEDGER = scored("FROM ledger_entries", "txn_date, seq")
NEW_MASTER_ROWS = "SELECT 1 AS batch, alert_seq AS row_id, * FROM alert_master WHERE source_tag = 'new'"
CYCLE_START = (
    "(date_trunc('month', if(day(txn_date) >= 15, txn_date, txn_date - 20))::DATE + 14)"
)
