"""DuckDB reference queries for the curation reports."""

KEPT_CATEGORIES_IN_LIST = (
    "('baby products', 'beauty', 'grocery  gourmet food', 'pet supplies')"
)
REVIEW_FIELDS = "product_id, title, user_id, helpfulness, score, text"
FINITE_SCORE = "CASE WHEN isfinite(TRY_CAST(score AS FLOAT)) THEN TRY_CAST(score AS FLOAT)::DOUBLE END"


def clean_label(column: str) -> str:
    return f"trim(replace(lower(regexp_replace({column}, '[^a-zA-Z]', ' ', 'g')), '  ', ' '))"


RECORD_CTES = r"""
split_records AS (
    SELECT *, regexp_split_to_array(record_text, '\r?\n') AS lines,
        list_filter([0, 1, 3, 5, 6, 9], lambda n: NOT contains(lines[n + 1], ': '))[1] AS bad_line
    FROM review_dump
),
sound_records AS (SELECT * FROM split_records WHERE len(lines) >= 10 AND bad_line IS NULL),
parsed AS (
    SELECT record_id, dump_name, file_name,
        split_part(lines[1], ': ', 2) AS product_id, split_part(lines[2], ': ', 2) AS title,
        split_part(lines[4], ': ', 2) AS user_id, split_part(lines[6], ': ', 2) AS helpfulness,
        split_part(lines[7], ': ', 2) AS score, split_part(lines[10], ': ', 2) AS text
    FROM sound_records
)"""

TAXONOMY_CTES = """
taxonomy_lines AS (
    SELECT line_id, file_name, coalesce(array_to_string(
        list_transform(regexp_extract_all(hex(line_bytes), '..'), lambda byte: chr(('0x' || byte)::INT)), ''
    ), '') AS line_text
    FROM taxonomy_dump
),
line_pairs AS (
    SELECT line_id, file_name, line_text AS product_id,
        lead(line_text) OVER (PARTITION BY file_name ORDER BY line_id) AS path
    FROM taxonomy_lines
    QUALIFY contains(line_text, 'B00') AND path IS NOT NULL
),
entries AS (
    SELECT line_id, file_name, product_id, string_split(path, ', ')[1] AS cat1,
        coalesce(string_split(path, ', ')[2], 'Unknown') AS cat2,
        coalesce(string_split(path, ', ')[3], 'Unknown') AS cat3
    FROM line_pairs
)"""

CURATION_CTES = f"""{RECORD_CTES}, {TAXONOMY_CTES},
joined AS (SELECT {REVIEW_FIELDS}, cat1, cat2, cat3 FROM parsed JOIN entries USING (product_id)),
without_copies AS (SELECT DISTINCT * FROM joined),
cleaned AS (
    SELECT {REVIEW_FIELDS}, {clean_label("cat1")} AS cat1, {clean_label("cat2")} AS cat2, {clean_label("cat3")} AS cat3
    FROM without_copies
),
curated AS (SELECT * FROM cleaned WHERE cat1 IN {KEPT_CATEGORIES_IN_LIST})"""

CURATED_REVIEWS_SQL = f"WITH {CURATION_CTES} SELECT * FROM curated"

PARSE_REVIEWS_SQL = (
    f"WITH {RECORD_CTES} SELECT record_id, dump_name, {REVIEW_FIELDS} FROM parsed"
)

PARSE_REVIEWS_WHOLE_VALUES_SQL = f"""
WITH {RECORD_CTES},
whole AS (
    SELECT record_id,
        list_transform(list_select(lines, [1, 2, 4, 6, 7, 10]), lambda line: line[strpos(line, ': ') + 2:]) AS v
    FROM sound_records
)
SELECT record_id, v[1] AS product_id, v[2] AS title, v[3] AS user_id, v[4] AS helpfulness, v[5] AS score,
    v[6] AS text, len(list_filter(v, lambda x: contains(x, ': '))) > 0 AS would_be_cut
FROM whole"""

QUARANTINE_MALFORMED_RECORDS_SQL = f"""
WITH {RECORD_CTES}
SELECT record_id, file_name, len(lines)::INT AS n_lines,
    CASE WHEN len(lines) < 10 THEN 'too_short' ELSE 'no_separator' END AS reason,
    CASE WHEN len(lines) >= 10 THEN bad_line END AS bad_line
FROM split_records ANTI JOIN sound_records USING (record_id)"""

UNION_REVIEWS_SQL = f"""
WITH {RECORD_CTES}
SELECT dump_name AS origin, {REVIEW_FIELDS} FROM parsed UNION ALL SELECT 'reviews', {REVIEW_FIELDS} FROM reviews"""

PAIR_TAXONOMY_LINES_SQL = (
    f"WITH {TAXONOMY_CTES} SELECT line_id, product_id, path FROM line_pairs"
)

PARSE_TAXONOMY_SQL = f"WITH {TAXONOMY_CTES} SELECT * EXCLUDE (file_name) FROM entries"

TAXONOMY_ALL_PATHS_SQL = f"""
WITH {TAXONOMY_CTES},
filled AS (
    SELECT line_id, file_name, trim(line_text, ' ' || chr(9)) AS content, line_text[1] IN (' ', chr(9)) AS is_path
    FROM taxonomy_lines WHERE content <> ''
)
SELECT path.line_id, product.content AS product_id,
    row_number() OVER (PARTITION BY product.line_id ORDER BY path.line_id)::INT AS path_no,
    string_split(path.content, ', ') AS levels
FROM (FROM filled WHERE is_path) AS path
ASOF JOIN (FROM filled WHERE NOT is_path) AS product
    ON path.file_name = product.file_name AND path.line_id > product.line_id"""

NORMALIZE_LABELS_SQL = f"""
WITH {TAXONOMY_CTES},
raw_labels AS (SELECT unnest([1, 2, 3]) AS level_no, unnest([cat1, cat2, cat3]) AS raw_label FROM entries)
SELECT level_no, raw_label, {clean_label("raw_label")} AS label, count(*) AS n_entries,
    CASE WHEN level_no = 1 THEN label IN {KEPT_CATEGORIES_IN_LIST} END AS kept
FROM raw_labels GROUP BY level_no, raw_label"""

FILTER_CATEGORIES_SQL = f"""
WITH {TAXONOMY_CTES},
cleaned AS (
    SELECT product_id, {clean_label("cat1")} AS cat1, {clean_label("cat2")} AS cat2, {clean_label("cat3")} AS cat3
    FROM (SELECT DISTINCT product_id, cat1, cat2, cat3 FROM entries)
)
SELECT * FROM cleaned WHERE cat1 IN {KEPT_CATEGORIES_IN_LIST}"""

ATTACH_CATEGORIES_SQL = f"""
WITH {TAXONOMY_CTES}
SELECT review_id, line_id, product_id, entries.cat1, cat2, cat3 FROM reviews JOIN entries USING (product_id)"""

DROP_NULL_TEXT_SQL = "SELECT * FROM reviews WHERE text IS NOT NULL"

DEDUPE_REVIEWS_SQL = f"""
SELECT min(review_id) AS review_id, {REVIEW_FIELDS}, cat1, count(*) AS n_copies
FROM reviews WHERE text IS NOT NULL GROUP BY ALL"""

CURATION_FUNNEL_SQL = f"""
WITH {CURATION_CTES},
with_entry AS (SELECT * FROM parsed SEMI JOIN entries USING (product_id)),
active AS (SELECT * FROM curated QUALIFY count(*) OVER (PARTITION BY user_id) >= 5),
popular AS (SELECT * FROM active QUALIFY count(*) OVER (PARTITION BY product_id) >= 30)
SELECT 1 AS stage_no, 'records' AS stage, count(*) AS n_rows, NULL::BIGINT AS n_users, NULL::BIGINT AS n_products
FROM review_dump
UNION ALL SELECT 2, 'parsed', count(*), count(DISTINCT user_id), count(DISTINCT product_id) FROM parsed
UNION ALL SELECT 3, 'matched', count(*), count(DISTINCT user_id), count(DISTINCT product_id) FROM with_entry
UNION ALL SELECT 4, 'joined', count(*), count(DISTINCT user_id), count(DISTINCT product_id) FROM joined
UNION ALL SELECT 5, 'distinct', count(*), count(DISTINCT user_id), count(DISTINCT product_id) FROM without_copies
UNION ALL SELECT 6, 'kept', count(*), count(DISTINCT user_id), count(DISTINCT product_id) FROM curated
UNION ALL SELECT 7, 'active_users', count(*), count(DISTINCT user_id), count(DISTINCT product_id) FROM active
UNION ALL SELECT 8, 'popular_products', count(*), count(DISTINCT user_id), count(DISTINCT product_id) FROM popular"""

DROPPED_PRODUCTS_SQL = f"""
WITH {CURATION_CTES},
lost AS (SELECT product_id, count(*) AS n_records FROM parsed ANTI JOIN curated USING (product_id) GROUP BY ALL),
listed AS (SELECT product_id, min({clean_label("cat1")}) AS cat1 FROM entries GROUP BY product_id)
SELECT product_id, CASE WHEN cat1 IS NULL THEN 'no_entry' ELSE 'other_category' END AS reason, cat1, n_records
FROM lost LEFT JOIN listed USING (product_id)"""

CATEGORY_SUMMARY_SQL = f"""
WITH {CURATION_CTES}
SELECT coalesce(cat1, '*') AS cat1, coalesce(cat2, '*') AS cat2, coalesce(cat3, '*') AS cat3,
    count(*) AS n_reviews, count(DISTINCT product_id) AS n_products, count(DISTINCT user_id) AS n_users,
    avg({FINITE_SCORE}) AS mean_score
FROM curated GROUP BY ROLLUP (cat1, cat2, cat3) HAVING count(*) > 0"""

PRODUCT_RATING_SUMMARY_SQL = f"""
WITH voted AS (
    SELECT *, TRY_CAST(split_part(helpfulness, '/', 1) AS BIGINT) AS helpful,
        TRY_CAST(split_part(helpfulness, '/', 2) AS BIGINT) AS total,
        regexp_full_match(helpfulness, '[0-9]{{1,9}}/[0-9]{{1,9}}') AND helpful <= total AS sound,
        count(title) OVER (PARTITION BY product_id, title) AS title_uses
    FROM reviews WHERE product_id IS NOT NULL
)
SELECT product_id, first(title ORDER BY title_uses DESC, title) AS title, count(*) AS n_reviews,
    count(DISTINCT user_id) AS n_users, avg({FINITE_SCORE}) AS mean_score,
    coalesce(sum(helpful) FILTER (sound), 0)::BIGINT AS helpful_votes,
    coalesce(sum(total) FILTER (sound), 0)::BIGINT AS total_votes
FROM voted GROUP BY product_id"""

REVIEWS_FOR_PRODUCT_SQL = "SELECT * FROM reviews WHERE product_id = 'B00RDR2E9B'"

PREVIEW_REVIEWS_SQL = "SELECT * FROM reviews ORDER BY review_id LIMIT 5"
