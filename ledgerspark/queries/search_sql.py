"""DuckDB reference SQL for the exact search queries, using brute-force pairwise comparison."""

from ledgerspark.queries.publishing_sql import (
    LATEST_RECORDS,
    MONTH_FILES_PUBLISH,
    READABLE_FILES,
)

_IS_VALID_EMBEDDING = (
    "len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64"
)


def _hits(doc_kind: str, top_k: int, join_condition: str = "true") -> str:
    return f"""
    SELECT r.request_id, r.account_id, r.month_key, d.doc_id, d.month_key AS doc_month,
        list_distance(r.embedding::DOUBLE[], d.embedding::DOUBLE[]) AS distance,
        (row_number() OVER (PARTITION BY request_id ORDER BY distance, doc_id))::INT AS hit_rank
    FROM (FROM search_requests WHERE {_IS_VALID_EMBEDDING}) r
    JOIN (FROM doc_vectors WHERE doc_kind = '{doc_kind}' AND {_IS_VALID_EMBEDDING}) d ON r.account_id = d.account_id AND {join_condition}
    QUALIFY hit_rank <= {top_k}"""


def _token_counts(relation: str, id_column: str, text_column: str) -> str:
    return f"""
    SELECT {id_column}, account_id, month_key, lower(word) AS token, count(*) AS n,
        sum(n * n) OVER (PARTITION BY {id_column}) AS norm
    FROM (
        SELECT {id_column}, account_id, month_key, unnest(regexp_extract_all({text_column}, '[A-Za-z0-9]+')) AS word FROM {relation})
    GROUP BY {id_column}, account_id, month_key, token"""


MONTH_TEXT_SEARCH = f"""
SELECT request_id, account_id, file_id, d.month_key AS found_month, sum(q.n * d.n) / sqrt(q.norm * d.norm) AS similarity
FROM ({_token_counts("search_requests", "request_id", "query_text")}) q
JOIN ({_token_counts(f"({READABLE_FILES})", "file_id", "file_text")}) d USING (account_id, token)
GROUP BY request_id, account_id, file_id, d.month_key, q.norm, d.norm
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY round(similarity, 13) DESC, file_id) = 1"""

NEAREST_MONTH = f"""
SELECT request_id, account_id, doc_id, doc_month AS found_month, distance,
    coalesce(doc_month = month_key, false) AS is_asked_month
FROM ({_hits("month", 1)})"""

RETRIEVE_TOP_TRANSACTIONS = f"""
SELECT request_id, hit_rank, account_id, doc_id, doc_month, distance FROM ({_hits("transaction", 20)})"""

RETRIEVE_WITHIN_MONTH = f"""
SELECT request_id, hit_rank, account_id, month_key, doc_id, distance
FROM ({_hits("transaction", 20, "r.month_key = d.month_key")})"""

RETRIEVAL_MONTH_COVERAGE = f"""
SELECT *, if(hits = 0, 0, month_hits / hits) AS purity, if(month_docs = 0, 0, month_hits / month_docs) AS coverage
FROM (
    SELECT request_id, r.account_id, r.month_key, count(doc_id) AS hits,
        count(*) FILTER (doc_month = r.month_key) AS month_hits,
        (SELECT count(*) FROM doc_vectors d
            WHERE doc_kind = 'transaction' AND d.account_id = r.account_id AND d.month_key = r.month_key) AS month_docs
    FROM search_requests r LEFT JOIN ({RETRIEVE_TOP_TRANSACTIONS}) USING (request_id)
    WHERE r.month_key IS NOT NULL GROUP BY request_id, r.account_id, r.month_key)"""

_RECORD_TEXT_COLUMNS = "account_id, month_key, record_no, concat_ws(' ', month_key, merchant_clean, category) AS wording"

MONTH_INDEX_LAG = f"""
WITH indexed AS MATERIALIZED (SELECT {_RECORD_TEXT_COLUMNS} FROM ({LATEST_RECORDS})),
touched AS MATERIALIZED (SELECT {_RECORD_TEXT_COLUMNS} FROM ({MONTH_FILES_PUBLISH})),
published AS (FROM touched UNION ALL FROM indexed ANTI JOIN touched USING (account_id, month_key))
SELECT account_id, month_key, count(p.wording) AS published_records, count(i.wording) AS indexed_records,
    count(DISTINCT i.wording) AS vectors, 0::BIGINT AS unsearchable_records,
    CASE WHEN indexed_records = 0 THEN 'missing' WHEN published_records = 0 THEN 'orphaned'
        WHEN bool_or(p.wording IS DISTINCT FROM i.wording) THEN 'stale' ELSE 'current' END AS status
FROM published p FULL JOIN indexed i USING (account_id, month_key, record_no) GROUP BY account_id, month_key"""
