"""DuckDB reference SQL for the final results of the streaming request queries."""

from reviewloom.queries.classifier_sql import SCORING_CTES
from reviewloom.queries.recommendations_sql import (
    BASKET_REQUEST_CTE,
    RECOMMENDATION_CTES,
)
from reviewloom.queries.text_sql import REQUEST_TEXT_CTES

RESPONSE_CTES = f"""{BASKET_REQUEST_CTE}, {RECOMMENDATION_CTES},
answers AS (
    SELECT request_id, received_at,
        coalesce(defect, CASE WHEN recommendations IS NULL THEN 'unknown' ELSE 'ok' END) AS status,
        CASE WHEN defect IS NULL THEN recommendations END AS predictions
    FROM requests LEFT JOIN lists USING (product_id)
)"""

SCORE_BASKET_REQUESTS_SQL = (
    f"WITH {RESPONSE_CTES} SELECT request_id, status, predictions FROM answers"
)

SCORE_TEXT_REQUESTS_SQL = f"""
WITH {REQUEST_TEXT_CTES}, texts AS (SELECT DISTINCT text FROM request_texts WHERE text IS NOT NULL), {SCORING_CTES}
SELECT request_id, text_no, label
FROM text_requests JOIN request_texts USING (request_id) LEFT JOIN (FROM probabilities WHERE is_best) USING (text)"""

ANSWER_TEXT_REQUESTS_SQL = f"""
WITH labels AS (
    SELECT request_id, list(label ORDER BY text_no) AS labels
    FROM (SELECT DISTINCT * FROM ({SCORE_TEXT_REQUESTS_SQL})) GROUP BY request_id
), requests AS (
    SELECT DISTINCT request_id, json_type(CASE WHEN json_valid(payload) THEN payload END, '$.inputs') = 'ARRAY' AS ok
    FROM text_requests
)
SELECT request_id, CASE WHEN ok THEN 'ok' ELSE 'invalid' END AS status,
    CASE WHEN ok THEN coalesce(labels, []) END AS predictions,
    CASE WHEN ok THEN json_object('predictions', predictions)::VARCHAR END AS body
FROM requests LEFT JOIN labels USING (request_id)"""

STREAM_REQUEST_HEALTH_SQL = f"""
WITH {RESPONSE_CTES}
SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start, count(*) AS n_requests,
    count(*) FILTER (status = 'ok') AS n_ok, count(*) FILTER (status = 'unknown') AS n_unknown,
    count(*) FILTER (status = 'empty') AS n_empty, count(*) FILTER (status = 'invalid') AS n_invalid,
    n_ok / n_requests AS ok_share
FROM (SELECT DISTINCT request_id, received_at, status FROM answers) GROUP BY hour_start"""
