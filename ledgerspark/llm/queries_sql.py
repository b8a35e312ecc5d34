"""Brute-force DuckDB reference queries for the corpus reports that can be expressed in SQL."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WHITESPACE_TOKENS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"
_ALPHANUMERIC_TOKENS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

JACCARD_GROUPS = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS shingle
    FROM (SELECT doc_id, {_WHITESPACE_TOKENS} AS w FROM documents) WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ) JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n + b.n - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_TOKENS} AS w FROM documents),
windows AS (
    SELECT item_id, least(len(w), 10) AS n,
        unnest([array_to_string(w[i:i + 9], ' ') FOR i IN range(1, greatest(len(w) - 8, 2))]) AS words
    FROM (SELECT item_id, {_ALPHANUMERIC_TOKENS} AS w FROM benchmark) WHERE len(w) > 0
), runs AS (
    SELECT doc_id, unnest(range(1, len(w) - n + 2)) AS place,
        unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)]) AS words
    FROM texts, (SELECT DISTINCT n FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT doc_id, item_id, unnest(range(place, place + n)) AS hit FROM runs JOIN windows USING (words))
    GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

# Covers only the license report columns derived from the base signatures.
BASE_LICENSE_MATCHES = f"""
WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_TOKENS} AS w FROM documents),
labelled AS (
    SELECT doc_id, len(w) AS n_words, [
        CASE WHEN w[i:i + 3] = ['under', 'the', 'mit', 'license'] THEN 'mit'
            WHEN w[i:i + 3] = ['apache', 'license', 'version', '2'] THEN 'apache-2'
            WHEN w[i:i + 2] = ['cc', 'by', 'nc'] THEN 'cc-by-nc' END
        FOR i IN range(1, len(w) + 1)
    ] AS labels
    FROM texts
), placed AS (SELECT *, [i - 1 FOR i IN range(1, n_words + 1) IF labels[i] IS NOT NULL] AS places FROM labelled)
SELECT doc_id, n_words, len(places) AS n_base, places[1] AS first_word, places[-1] AS last_word,
    coalesce(array_to_string(list_sort(list_distinct(labels)), ','), '') AS base_labels
FROM placed
"""

# Covers only the rule-based part of the URL report; the verdict is null when no rule matches.
URL_RULE_VERDICTS = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
        ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), parts AS (
    SELECT page_id,
        translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT page_id, p.host, p.path, best.rule, best.verdict
FROM parts p LEFT JOIN LATERAL (
    SELECT r.host || r.path AS rule, r.verdict FROM rules r
    WHERE ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
    ORDER BY length(rule) DESC LIMIT 1
) best ON true
"""

SOURCE_DIVERGENCE = rf"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
), counts AS MATERIALIZED (
    SELECT lang, source, term, count(*) AS n FROM (SELECT * EXCLUDE (terms), unnest(terms) AS term FROM texts)
    GROUP BY lang, source, term QUALIFY sum(count(DISTINCT row_no)) OVER (PARTITION BY lang, term) >= 3
), shares AS MATERIALIZED (
    SELECT lang, source, term, coalesce(n, 0)::HUGEINT AS c,
        1 + 1000000000 * (c + 1) // sum(c + 1) OVER own AS p,
        1 + 1000000000 * (sum(c) OVER (PARTITION BY lang, term) + 1)
            // (sum(c) OVER (PARTITION BY lang) + count(*) OVER own) AS lang_p
    FROM (SELECT DISTINCT lang, source FROM texts) JOIN (SELECT DISTINCT lang, term FROM counts) USING (lang)
    LEFT JOIN counts USING (lang, source, term)
    WINDOW own AS (PARTITION BY lang, source)
), costs AS (
    SELECT lang, a.source, 'pair' AS part, b.source AS item, (a.p - b.p) * (a.p - b.p) // b.p AS f
    FROM shares a JOIN shares b USING (lang, term) WHERE a.source <> b.source
    UNION ALL
    SELECT lang, a.source, 'pair', b.source, 0
    FROM (SELECT DISTINCT lang, source FROM texts) a JOIN (SELECT DISTINCT lang, source FROM texts) b USING (lang)
    WHERE a.source <> b.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - lang_p) * (p - lang_p) // lang_p FROM shares WHERE c > 0 AND p > lang_p
)
SELECT lang, source, part, item, sum(f)::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY sum(f) DESC, item))::INT AS rank
FROM costs GROUP BY lang, source, part, item QUALIFY part = 'pair' OR rank <= 200
"""
