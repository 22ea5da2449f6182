"""DuckDB reference queries for the ratings reports."""

MEAN_SCORE = "avg(TRY_CAST(score AS FLOAT)::DOUBLE)"
RATING = f"CASE WHEN isfinite({MEAN_SCORE}) THEN {MEAN_SCORE} ELSE 0 END"

RATING_CTES = f"""
active AS (SELECT * FROM reviews QUALIFY count(user_id) OVER (PARTITION BY user_id) >= 5),
supported AS (SELECT * FROM active QUALIFY count(product_id) OVER (PARTITION BY product_id) >= 30),
cells AS (SELECT user_id, product_id, count(*) AS n_reviews, {RATING} AS rating FROM supported GROUP BY ALL)"""

SELECT_RATINGS_SQL = "SELECT review_id, user_id, product_id, TRY_CAST(score AS FLOAT) AS score FROM reviews"

ACTIVE_USER_COUNTS_SQL = (
    f"WITH {RATING_CTES} SELECT user_id, count(*) AS n_reviews FROM active GROUP BY ALL"
)

KEEP_ACTIVE_USERS_SQL = f"WITH {RATING_CTES} SELECT * FROM active"

POPULAR_PRODUCT_COUNTS_SQL = f"WITH {RATING_CTES} SELECT product_id, count(*) AS n_reviews FROM supported GROUP BY ALL"

KEEP_POPULAR_PRODUCTS_SQL = f"WITH {RATING_CTES} SELECT * FROM supported"

SUPPORTED_RATINGS_SQL = f"""
WITH {RATING_CTES} SELECT review_id, user_id, product_id, TRY_CAST(score AS FLOAT) AS score FROM supported"""

MEAN_RATINGS_SQL = f"WITH {RATING_CTES} SELECT * FROM cells"

PAGED_RATINGS_SQL = f"""
WITH {RATING_CTES}, paged AS (SELECT *, (dense_rank() OVER (ORDER BY product_id) - 1) // 1000 AS page_no FROM cells)
SELECT user_id, page_no, list(product_id ORDER BY product_id) AS product_ids,
    list(rating ORDER BY product_id) AS ratings
FROM paged GROUP BY user_id, page_no"""

ITEM_VECTORS_SQL = f"""
WITH {RATING_CTES}
SELECT product_id, list(user_id ORDER BY user_id) AS user_ids, list(rating ORDER BY user_id) AS ratings,
    count(*) AS n_users, sqrt(sum(rating * rating)) AS norm
FROM cells GROUP BY product_id"""

SUPPORT_THRESHOLD_GRID_SQL = """
WITH grid AS (SELECT min_user, unnest([10, 30, 100]) AS min_product FROM (SELECT unnest([2, 5, 10]) AS min_user)),
counted AS (SELECT user_id, product_id, count(user_id) OVER (PARTITION BY user_id) AS by_user FROM reviews),
kept AS (
    SELECT * FROM grid JOIN counted ON by_user >= min_user
    QUALIFY count(product_id) OVER (PARTITION BY min_user, min_product, product_id) >= min_product
)
SELECT min_user, min_product, count(user_id) AS n_rows, count(DISTINCT user_id) AS n_users,
    count(DISTINCT product_id) AS n_products,
    count(DISTINCT (user_id, product_id)) FILTER (user_id IS NOT NULL) AS n_cells
FROM grid LEFT JOIN kept USING (min_user, min_product) GROUP BY min_user, min_product"""

RATING_CORE_SQL = """
WITH RECURSIVE peeled AS (
    SELECT review_id, user_id, product_id, 0 AS step, -1::BIGINT AS n_before
    FROM reviews WHERE user_id IS NOT NULL AND product_id IS NOT NULL
    UNION ALL
    SELECT review_id, user_id, product_id, step + 1, count(*) OVER () FROM peeled
    QUALIFY count(*) OVER () <> n_before
        AND count(*) OVER (PARTITION BY user_id) >= 5 AND count(*) OVER (PARTITION BY product_id) >= 30
)
SELECT review_id, user_id, product_id FROM peeled QUALIFY count(*) OVER (PARTITION BY step) = n_before"""
