"""Explicit schemas as DDL strings. This library never uses schema inference."""

MONEY = "decimal(18,2)"

_TRANSACTION = f"account_id bigint, txn_date date, merchant_clean string, amount {MONEY}, category string"
_FIGURES = (
    "cumulative_category_spend double, monthly_spend_category double, budget double, budget_utilization double, "
    "monthly_total_spend double, other_ratio double, rolling_mean double, rolling_std double, z_score double"
)
_FEATURES = f"month_label string, {_FIGURES}"
_SIGNALS = "spike_anomaly boolean, budget_anomaly boolean, other_anomaly boolean"

# Input tables.
LEDGER_ENTRIES = f"seq bigint, {_TRANSACTION}, source_tag string"
STATEMENT_LINES = "line_id bigint, account_id bigint, file_name string, has_header boolean, line_no int, line_text string"
ALERT_MESSAGES = (
    "message_id bigint, account_id bigint, uid string, sender string, date_header string, "
    "body_text string, body_html string, landed_at timestamp_ntz"
)
ALERT_MASTER = f"alert_seq bigint, {_TRANSACTION}, source_tag string"
ANOMALY_REVIEWS = (
    "review_id bigint, seq bigint, is_anomaly boolean, reviewed_at timestamp_ntz"
)
MONTH_FILES = "file_id bigint, account_id bigint, file_name string, file_text string"
DOC_VECTORS = "doc_id bigint, account_id bigint, doc_kind string, month_key string, doc_text string, embedding array<float>"
SEARCH_REQUESTS = "request_id bigint, account_id bigint, month_key string, query_text string, embedding array<float>"
SUMMARY_REPLIES = (
    "reply_id bigint, account_id bigint, month_key string, reply_text string"
)
CATEGORY_RULES = "priority bigint, keyword string, category string"
BUDGETS = f"category string, budget {MONEY}"
EVENT_CALENDAR = "holiday string, ds date, lower_window int, upper_window int"

# Positional columns of a bank export, and the backfill stages derived from them.
STATEMENT_FIELDS = (
    "date_text string, merchant string, debit string, credit string, card_no string"
)
RAW_STAGE = (
    f"line_id bigint, account_id bigint, txn_date date, merchant string, amount {MONEY}"
)
CLASSIFIED_STAGE = f"line_id bigint, {_TRANSACTION}"
FEATURE_STAGE = f"{CLASSIFIED_STAGE}, {_FEATURES}, other_share double"

# State persisted between runs. ``origin`` and ``row_id`` record a ledger row's source and its ID in that source.
ALERT_TRANSACTIONS = f"message_id bigint, {_TRANSACTION}, landed_at timestamp_ntz"
STORED_MASTER = f"{ALERT_MASTER}, message_id bigint"
STORED_LEDGER = f"{LEDGER_ENTRIES}, origin string, row_id bigint"
SCORED_LEDGER = (
    f"{STORED_LEDGER}, {_FEATURES}, other_share double, {_SIGNALS}, any_anomaly boolean"
)
LEAD_IN = f"seq bigint, account_id bigint, txn_date date, amount {MONEY}, category string, month_key string"
ANOMALY_LOG = f"load_no int, row_id bigint, {_TRANSACTION}, {_SIGNALS}"
DAILY_FINDINGS = f"message_id bigint, run_day date, {_TRANSACTION}, budget_utilization double, other_ratio double, {_SIGNALS}"
MONTHLY_COUNTS = "account_id bigint, month_start date, total_transactions bigint, anomalies bigint, normal bigint"
_LEVEL_COUNT = (
    "z_level int, budget_level int, other_level int, truth boolean, count bigint"
)
MONTHLY_LEVELS = f"month_key string, {_LEVEL_COUNT}"
MONTHLY_COUNTS_AND_LEVELS = (
    f"{MONTHLY_COUNTS}, levels array<struct<{_LEVEL_COUNT}, flagged boolean>>"
)
ACCOUNT_SWEEP = (
    "account_id bigint, z_thresh double, budget_thresh double, other_ratio_thresh double, "
    "tp bigint, fp bigint, fn bigint, tn bigint, precision double, recall double, f1 double"
)

# Documents exchanged as JSON.
SCORED_RECORD = (
    f"date date, merchant_clean string, amount {MONEY}, category string, source string, month string, "
    f"{_FIGURES}, {_SIGNALS}, any_anomaly boolean"
)
FORECAST_DOCUMENT = (
    "account_id bigint, "
    "forecasts map<string,array<struct<ds:date,yhat:double,yhat_lower:double,yhat_upper:double>>>"
)
MONTH_SUMMARY = (
    "month string, total_spend double, "
    "categories array<struct<category:string,monthly_spend:double,budget:double,overspend_percent:double,"
    "anomalies:array<string>,rolling_mean:double,rolling_std:double>>, recommendations string"
)


def column_names(schema: str) -> list[str]:
    """Return the top-level column names of a schema defined in this module."""
    return [field.split()[0] for field in schema.split(", ")]


TRANSACTION_COLUMNS = column_names(_TRANSACTION)
FEATURE_COLUMNS = column_names(_FEATURES)
SIGNAL_COLUMNS = column_names(_SIGNALS)
FLAG_COLUMNS = [*SIGNAL_COLUMNS, "any_anomaly"]
SCORED_COLUMNS = [*TRANSACTION_COLUMNS, *FEATURE_COLUMNS, *FLAG_COLUMNS]
SUMMARY_COLUMNS = column_names(MONTH_SUMMARY)
SUMMARY_ENTRY_FIELDS = [
    "category",
    "monthly_spend",
    "budget",
    "overspend_percent",
    "anomalies",
    "rolling_mean",
    "rolling_std",
]
