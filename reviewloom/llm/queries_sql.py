"""DuckDB reference queries for the reports in :mod:`reviewloom.llm.queries` that can be expressed in SQL."""

_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EMBEDDING_NEIGHBOURS_SQL = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector) AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id AND len(q.vector) = len(c.vector)
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""

EXACT_COPIES_SQL = f"""
WITH normalized AS (SELECT doc_id, {_LOWER.format("coalesce(text, '')")} AS text FROM documents)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = max(doc_id) OVER equal AS kept, sha256(text) AS text_sha256
FROM normalized WINDOW equal AS (PARTITION BY text)
"""

URL_VERDICTS_SQL = rf"""
WITH parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)([^#]*)', ['host', 'path', 'query']) AS url
    FROM pages
), urls AS (
    SELECT page_id, {_LOWER.format("url.host")} AS host, url.path AS path,
           {_LOWER.format("url.host || url.path || url.query")} AS address
    FROM parts
), sites(site, prefix, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), words(word) AS (
    SELECT unnest(['casino', 'poker', 'bets', 'betting', 'adult', 'porn', 'xxx', 'pills', 'viagra', 'spam', 'warez',
                   'ads', 'adserver'])
), patterns(pattern, regex) AS (
    SELECT '^' || word || '^', '(^|[^a-z0-9])' || word FROM words
    UNION ALL VALUES ('/wp-login.php^', '/wp-login\.php'), ('.exe^', '\.exe')
), by_site AS (
    SELECT page_id, host, path, address,
           arg_max(site || prefix, len(site || prefix)) AS rule, arg_max(verdict, len(site || prefix)) AS verdict
    FROM urls LEFT JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
    GROUP BY ALL
)
SELECT page_id, host, path, rule, coalesce(verdict, if(count(pattern) > 0, 'block', 'allow')) AS verdict,
       first(pattern ORDER BY len(pattern) DESC, pattern DESC) AS pattern
FROM by_site LEFT JOIN patterns ON rule IS NULL AND regexp_matches(address, regex || '([^a-z0-9]|$)')
GROUP BY page_id, host, path, rule, by_site.verdict
"""
