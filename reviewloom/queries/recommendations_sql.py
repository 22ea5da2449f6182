"""DuckDB reference SQL for the recommendation queries."""

from reviewloom.queries.curation_sql import TAXONOMY_CTES, clean_label

RECOMMENDATION_CTES = """
lists AS (
    SELECT product_id, recommendations FROM recommender_lists
    WHERE version_id = (SELECT max(version_id) FROM recommender_lists)
),
list_entries AS (
    SELECT product_id, generate_subscripts(recommendations, 1)::INT AS rank_no, unnest(recommendations) AS other_id
    FROM lists
)"""

BASKET_REQUEST_CTE = """
requests AS (
    SELECT request_id, received_at, json_extract_string(body, '$.inputs.basket[0]') AS product_id,
        CASE
            WHEN coalesce(json_type(body, '$.inputs.customer_id'), 'NULL') = 'NULL' THEN 'invalid'
            WHEN json_type(body, '$.inputs.basket') IS DISTINCT FROM 'ARRAY' THEN 'invalid'
            WHEN json_array_length(body, '$.inputs.basket') = 0 THEN 'empty'
        END AS defect
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM basket_requests)
)"""

RECOMMEND_SQL = f"""
WITH {RECOMMENDATION_CTES}
SELECT basket_id, customer_id, basket[1] AS product_id, recommendations
FROM baskets LEFT JOIN lists ON lists.product_id = basket[1]"""

REPLAY_BASKET_REQUESTS_SQL = f"""
WITH {BASKET_REQUEST_CTE},
dated AS (
    SELECT DISTINCT *, (
        SELECT first(version_id ORDER BY registered_at DESC, version_id DESC) FROM model_versions
        WHERE model_name = 'recommender' AND registered_at <= received_at
    ) AS version_id
    FROM requests
)
SELECT request_id, version_id,
    coalesce(defect, CASE WHEN version_id IS NULL THEN 'no_model' WHEN recommendations IS NULL THEN 'unknown' END, 'ok')
    AS status,
    CASE WHEN defect IS NULL THEN recommendations END AS predictions
FROM dated LEFT JOIN recommender_lists USING (version_id, product_id)"""

MISSED_PRODUCTS_SQL = f"""
WITH {RECOMMENDATION_CTES},
demand AS (SELECT basket[1] AS product_id, count(*) AS n_baskets FROM baskets WHERE basket[1] IS NOT NULL GROUP BY ALL)
SELECT product_id, n_baskets,
    (SELECT count(*) FROM reviews WHERE product_id = demand.product_id) AS n_reviews,
    (SELECT max(version_id) FROM recommender_lists WHERE product_id = demand.product_id) AS last_version_id
FROM demand ANTI JOIN lists USING (product_id)"""

RECOMMENDATION_EXPOSURE_SQL = f"""
WITH {RECOMMENDATION_CTES},
answered AS (SELECT basket_id, product_id FROM baskets JOIN lists ON product_id = basket[1]),
shown AS (
    SELECT other_id AS product_id, count(DISTINCT list_entries.product_id) AS n_lists, count(DISTINCT basket_id) AS n
    FROM list_entries LEFT JOIN answered USING (product_id) WHERE other_id IS NOT NULL GROUP BY other_id
)
SELECT product_id, coalesce(n_lists, 0) AS n_lists, coalesce(n, 0) AS n_baskets,
    coalesce(n, 0) / (SELECT nullif(count(*), 0) FROM answered) AS basket_share
FROM lists FULL JOIN shown USING (product_id)"""

BASKET_HIT_RATE_SQL = """
WITH tests AS (
    SELECT basket[1] AS product_id, list_filter(basket, lambda item: item <> basket[1]) AS targets
    FROM baskets WHERE len(targets) > 0
),
answers AS (
    SELECT version_id,
        list_position(list_transform(recommendations, lambda item: list_contains(targets, item)), true) AS hit_rank
    FROM tests JOIN recommender_lists USING (product_id)
),
versions AS (SELECT DISTINCT version_id, (SELECT count(*) FROM tests) AS n_baskets FROM recommender_lists)
SELECT version_id, n_baskets, count(answers.version_id) AS n_answered, count(hit_rank) AS n_hits,
    count(hit_rank) / nullif(n_baskets, 0) AS hit_rate,
    coalesce(sum(1 / hit_rank), 0) / nullif(n_baskets, 0) AS mean_reciprocal_rank
FROM versions LEFT JOIN answers USING (version_id) GROUP BY version_id, n_baskets"""

RECOMMENDER_VERSION_DIFF_SQL = """
WITH aged AS (SELECT *, dense_rank() OVER (ORDER BY version_id DESC) AS age FROM recommender_lists),
compared AS (
    SELECT product_id, newer.recommendations AS new_list, older.recommendations AS old_list,
        list_distinct(coalesce(new_list, [])) AS new_ids, list_distinct(coalesce(old_list, [])) AS old_ids,
        len(list_intersect(new_ids, old_ids))::INT AS n_shared
    FROM (FROM aged WHERE age = 1) AS newer FULL JOIN (FROM aged WHERE age = 2) AS older USING (product_id)
)
SELECT product_id,
    CASE
        WHEN old_list IS NULL THEN 'added' WHEN new_list IS NULL THEN 'removed' WHEN old_list = new_list THEN 'same'
        WHEN list_sort(old_ids) = list_sort(new_ids) THEN 'reordered' ELSE 'changed'
    END AS change_kind,
    n_shared, (len(new_ids) - n_shared)::INT AS n_gained, (len(old_ids) - n_shared)::INT AS n_lost
FROM compared"""

NEIGHBOUR_REVIEWS_SQL = f"""
WITH {RECOMMENDATION_CTES},
shown AS (
    SELECT 0 AS rank_no, 'B00RDR2E9B' AS product_id
    UNION ALL SELECT rank_no, other_id FROM list_entries WHERE product_id = 'B00RDR2E9B'
)
SELECT rank_no, review_id, product_id, title, score, text FROM shown JOIN reviews USING (product_id)"""

NEIGHBOUR_GROUPS_SQL = f"""
WITH RECURSIVE {RECOMMENDATION_CTES},
links AS (SELECT product_id, other_id FROM list_entries INTERSECT SELECT other_id, product_id FROM list_entries),
reachable AS (
    SELECT product_id AS origin, product_id FROM lists
    UNION SELECT origin, other_id FROM reachable JOIN links USING (product_id)
)
SELECT origin AS product_id, min(reachable.product_id) AS group_id, count(*) AS group_size
FROM reachable GROUP BY origin"""

NEIGHBOUR_CATEGORY_AGREEMENT_SQL = f"""
WITH {RECOMMENDATION_CTES}, {TAXONOMY_CTES},
tops AS (SELECT product_id, {clean_label("arg_min(cat1, line_id)")} AS label FROM entries GROUP BY product_id)
SELECT coalesce(own.label, '?') AS category, coalesce(other.label, '?') AS other_category, count(*) AS n_pairs,
    count(*) / sum(count(*)) OVER (PARTITION BY category) AS pair_share
FROM list_entries LEFT JOIN tops own USING (product_id) LEFT JOIN tops other ON other.product_id = other_id
WHERE other_id IS NOT NULL GROUP BY category, other_category"""

NEIGHBOUR_SHARED_REVIEWERS_SQL = f"""
WITH {RECOMMENDATION_CTES},
audiences AS (SELECT product_id, list(DISTINCT user_id) AS users FROM reviews WHERE user_id IS NOT NULL GROUP BY ALL)
SELECT list_entries.product_id, rank_no, other_id,
    coalesce(len(list_intersect(own.users, other.users)), 0) AS n_shared,
    n_shared / nullif(coalesce(len(own.users), 0) + coalesce(len(other.users), 0) - n_shared, 0) AS jaccard
FROM list_entries LEFT JOIN audiences own USING (product_id) LEFT JOIN audiences other ON other.product_id = other_id
WHERE other_id IS NOT NULL"""
