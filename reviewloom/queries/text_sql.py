"""DuckDB reference SQL for the text feature queries."""

TOKENS = r"regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')"

TERM_CTES = f"""
documents AS (SELECT * FROM reviews WHERE text IS NOT NULL),
token_counts AS (
    SELECT review_id, term, count(*) AS n_uses
    FROM (SELECT review_id, unnest({TOKENS}) AS term FROM documents) GROUP BY ALL
),
term_counts AS (SELECT * FROM token_counts WHERE term NOT IN (SELECT word FROM stop_words)),
vocabulary AS (
    SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_no, count(*) AS n_docs, sum(n_uses)::BIGINT AS n_uses,
        ln((1 + (SELECT count(*) FROM documents)) / (1 + count(*))) + 1 AS idf
    FROM term_counts GROUP BY term
),
weights AS (
    SELECT review_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY review_id)) AS weight
    FROM (SELECT review_id, term, term_counts.n_uses * idf AS raw FROM term_counts JOIN vocabulary USING (term))
)"""

STORED_VOCABULARY_CTE = """
stored_vocabulary AS (
    SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_no, idf
    FROM classifier_terms WHERE version_id = (SELECT max(version_id) FROM classifier_terms)
)"""

REQUEST_TEXT_CTES = """
request_inputs AS (
    SELECT DISTINCT request_id, received_at,
        json_extract_string(CASE WHEN json_valid(payload) THEN payload END, '$.inputs[*]') AS texts
    FROM text_requests
),
request_texts AS (
    SELECT request_id, received_at, (generate_subscripts(texts, 1) - 1)::INT AS text_no, unnest(texts) AS text
    FROM request_inputs
)"""

TOKENIZE_REVIEWS_SQL = f"""
SELECT review_id, tokens, list_filter(tokens, lambda token: NOT list_contains(stop_list, token)) AS terms
FROM (
    SELECT review_id, {TOKENS} AS tokens, (SELECT coalesce(list(word), []) FROM stop_words) AS stop_list
    FROM reviews WHERE text IS NOT NULL
)"""

TERM_COUNTS_SQL = f"WITH {TERM_CTES} SELECT * FROM term_counts"

FIT_VOCABULARY_SQL = f"WITH {TERM_CTES} SELECT * FROM vocabulary"

TFIDF_SQL = f"WITH {TERM_CTES} SELECT * FROM weights"

TFIDF_STORED_VOCABULARY_SQL = f"""
WITH {TERM_CTES}, {STORED_VOCABULARY_CTE}
SELECT review_id, term, term_no, n_uses * idf / sqrt(sum((n_uses * idf) ** 2) OVER (PARTITION BY review_id)) AS weight
FROM token_counts JOIN stored_vocabulary USING (term)"""

CATEGORY_TOP_TERMS_SQL = f"""
WITH {TERM_CTES},
labelled AS (SELECT review_id, cat1, count(*) OVER (PARTITION BY cat1) AS n FROM documents WHERE cat1 IS NOT NULL),
means AS (
    SELECT cat1, term, sum(weight) / n AS mean_weight, count(*) AS n_docs
    FROM weights JOIN labelled USING (review_id) GROUP BY cat1, term, n
)
SELECT cat1, row_number() OVER (PARTITION BY cat1 ORDER BY round(mean_weight, 10) DESC, term)::INT AS rank_no,
    term, mean_weight, n_docs
FROM means QUALIFY rank_no <= 20"""

UNKNOWN_REQUEST_TERMS_SQL = f"""
WITH {REQUEST_TEXT_CTES}, {STORED_VOCABULARY_CTE}
SELECT term, count(*) AS n_uses, count(DISTINCT request_id) AS n_requests, min(received_at) AS first_seen
FROM (SELECT request_id, received_at, unnest({TOKENS}) AS term FROM request_texts)
WHERE term NOT IN (SELECT word FROM stop_words UNION ALL SELECT term FROM stored_vocabulary)
GROUP BY term"""
