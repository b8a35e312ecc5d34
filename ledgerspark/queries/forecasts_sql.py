"""DuckDB reference SQL for the time series queries and the staged forecast model."""

_DATED_ENTRIES = "SELECT *, date_trunc('month', txn_date)::DATE AS ds FROM ledger_entries WHERE txn_date IS NOT NULL"
_EXPENSES = f"{_DATED_ENTRIES} AND amount < 0"
_PIVOT_CATEGORIES = (
    "Bills",
    "Food",
    "Grocery",
    "Other",
    "Shopping",
    "Utility",
    "cashback",
    "trip",
)
_PIVOT_COLUMNS = ", ".join(
    f"sum(if(category = '{name}', amount, 0))::DOUBLE AS {name.lower()}"
    for name in _PIVOT_CATEGORIES
)


def _month_spine(source_sql: str) -> str:
    return f"""
    SELECT account_id, unnest(generate_series(min(ds), max(ds), INTERVAL 1 MONTH))::DATE AS ds
    FROM ({source_sql}) GROUP BY account_id"""


def _with_events(source_sql: str) -> str:
    return f"""
    SELECT * EXCLUDE (holidays), holidays IS NOT NULL AS is_event, coalesce(holidays, '') AS event_names FROM (
        SELECT *, (
            SELECT string_agg(DISTINCT holiday, ',' ORDER BY holiday) FROM event_calendar e
            WHERE s.ds BETWEEN e.ds + lower_window AND e.ds + upper_window) AS holidays
        FROM ({source_sql}) s)"""


def _fit_staged_model(frame_sql: str) -> str:
    """Return SQL that fits the staged model to the forecast frame rows with a non-null ``y``."""
    return f"""
    WITH frame AS (SELECT *, datediff('month', DATE '2020-01-01', ds) AS x, month(ds) AS season FROM ({frame_sql})),
    lines AS (
        SELECT account_id, category, if(count(*) > 1, regr_slope(y, x), 0) AS slope, avg(y) - slope * avg(x) AS level
        FROM (
            FROM frame WHERE y IS NOT NULL
            QUALIFY is_event = bool_and(is_event) OVER (PARTITION BY account_id, category))
        GROUP BY account_id, category),
    trended AS (SELECT frame.*, level + slope * x AS trend FROM frame JOIN lines USING (account_id, category)),
    seasoned AS (
        SELECT *, if(count(y) OVER (PARTITION BY account_id, category) < 24, 0, coalesce(
            avg(y - trend) FILTER (NOT is_event) OVER (PARTITION BY account_id, category, season), 0)) AS seasonal
        FROM trended),
    fitted AS (
        SELECT *, if(is_event, coalesce(
                avg(y - trend - seasonal) FILTER (is_event) OVER (PARTITION BY account_id, category), 0), 0
            ) AS event_effect, trend + seasonal + event_effect AS yhat
        FROM seasoned)
    SELECT *, 1.2816 * coalesce(stddev_samp(y - yhat) OVER (PARTITION BY account_id, category), 0) AS margin,
        yhat - margin AS yhat_lower, yhat + margin AS yhat_upper
    FROM fitted"""


MONTHLY_EXPENSES = f"""
SELECT m.account_id, m.ds, t.y, m.ds <> t.ds AS is_filled
FROM ({_month_spine(_EXPENSES)}) m
ASOF JOIN (SELECT account_id, ds, sum(amount)::DOUBLE AS y FROM ({_EXPENSES}) GROUP BY ALL) t
    ON m.account_id = t.account_id AND m.ds >= t.ds"""

CATEGORY_MONTH_PIVOT = f"""
SELECT account_id, ds AS month_start, {_PIVOT_COLUMNS}, sum(if(category NOT IN {_PIVOT_CATEGORIES}, amount, 0))::DOUBLE AS unlisted
FROM ({_month_spine(_DATED_ENTRIES)}) LEFT JOIN ({_DATED_ENTRIES}) USING (account_id, ds) GROUP BY ALL"""

CATEGORY_MONTH_SERIES = f"""
SELECT *, (y + lag(y) OVER (series ORDER BY ds)) / 2 AS y_smooth,
    row_number() OVER (series ORDER BY ds DESC) <= 3 AS is_test
FROM (
    SELECT account_id, category, ds, coalesce(sum(amount), 0)::DOUBLE AS y
    FROM ({_month_spine(_DATED_ENTRIES)})
    JOIN (SELECT DISTINCT account_id, category FROM ({_DATED_ENTRIES})) USING (account_id)
    LEFT JOIN ({_DATED_ENTRIES}) USING (account_id, category, ds) GROUP BY ALL)
WINDOW series AS (PARTITION BY account_id, category)"""

TOTAL_SERIES_PREPARED = f"""
SELECT account_id, ds, y, y_clean,
    coalesce(middle, lead(middle) OVER by_month, lag(middle) OVER by_month) AS y_smooth,
    row_number() OVER (PARTITION BY account_id ORDER BY ds DESC) <= 3 AS is_test
FROM (
    SELECT *, if(count(*) OVER nearby = 3, median(y_clean) OVER nearby, NULL) AS middle
    FROM (SELECT *, least(greatest(y, -1000), -10) AS y_clean FROM ({MONTHLY_EXPENSES}) WHERE ds <> DATE '2025-06-01')
    WINDOW nearby AS (PARTITION BY account_id ORDER BY ds ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING))
WINDOW by_month AS (PARTITION BY account_id ORDER BY ds)"""

FORECAST_FRAME = _with_events(f"""
WITH past AS ({CATEGORY_MONTH_SERIES})
SELECT account_id, category, ds, y, false AS is_future FROM past
UNION ALL
SELECT account_id, category, (max(ds) + to_months(unnest([1, 2, 3])))::DATE, NULL, true
FROM past GROUP BY account_id, category""")

FORECAST_STAGED = f"""
SELECT account_id, category, ds, is_future, trend, seasonal, event_effect, yhat, yhat_lower, yhat_upper
FROM ({_fit_staged_model(FORECAST_FRAME)})"""

_TRAINING = f"SELECT * REPLACE (if(is_test, NULL, y) AS y), y AS actual FROM ({CATEGORY_MONTH_SERIES})"

FORECAST_STAGED_BACKTEST = f"""
SELECT account_id, category, count(y)::INT AS train_months, avg(abs(actual - yhat)) FILTER (is_test) AS mae,
    sqrt(avg((actual - yhat) ^ 2) FILTER (is_test)) AS rmse
FROM ({_fit_staged_model(_with_events(_TRAINING))}) GROUP BY account_id, category"""

FORECAST_JSON_EXCHANGE = f"""
SELECT account_id, category, (row_number() OVER (PARTITION BY account_id, category ORDER BY ds))::INT AS record_no,
    ds, yhat, yhat_lower, yhat_upper
FROM (
    FROM ({FORECAST_STAGED}) WHERE category IN ('Food', 'Grocery', 'Utility')
    QUALIFY row_number() OVER (PARTITION BY account_id, category ORDER BY ds DESC) <= 5)"""

FORECAST_BUDGET_OUTLOOK = f"""
SELECT account_id, category, ds,
    (row_number() OVER (PARTITION BY account_id, category ORDER BY ds))::INT AS months_ahead, yhat, allowed AS budget,
    abs(yhat) / if(allowed = 0, 1, allowed) AS expected_utilization,
    greatest(abs(yhat) - allowed, 0) AS expected_overrun,
    greatest(greatest(abs(yhat_lower), abs(yhat_upper)) - allowed, 0) AS worst_overrun
FROM (SELECT *, coalesce(budget, 0)::DOUBLE AS allowed FROM ({FORECAST_STAGED}) LEFT JOIN budgets USING (category))
WHERE is_future"""
