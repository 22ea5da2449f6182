"""DuckDB reference queries for the results of saving and deploying registered models."""

RUN_CTES = """
runs AS (
    SELECT * FROM model_versions WHERE run_id IS NOT NULL
    QUALIFY version_id = max(version_id) OVER (PARTITION BY model_name, run_id)
),
served AS (SELECT * FROM runs QUALIFY version_id = max(version_id) OVER (PARTITION BY model_name))"""

SAVE_AND_LOAD_MODELS_SQL = f"""
WITH {RUN_CTES},
entries AS (
    SELECT version_id, len(recommendations) AS n FROM recommender_lists
    UNION ALL SELECT version_id, len(weights) FROM classifier_terms
)
SELECT model_name, run_id, version_id, job_id, git_sha, tracking_id,
    (SELECT count(*) FROM entries WHERE version_id = runs.version_id) AS n_entries,
    (SELECT coalesce(sum(n), 0)::BIGINT FROM entries WHERE version_id = runs.version_id) AS n_values,
    (SELECT count(*) FROM classifier_classes WHERE version_id = runs.version_id) AS n_labels
FROM runs"""

DEPLOY_CLASSIFIER_SQL = f"""
WITH {RUN_CTES},
classes AS (SELECT *, row_number() OVER (PARTITION BY version_id ORDER BY label) AS class_no FROM classifier_classes)
SELECT label, term, idf, weights[class_no] AS weight, intercept, version_id, run_id, git_sha
FROM served JOIN classes USING (version_id) JOIN classifier_terms USING (version_id) WHERE model_name = 'classifier'"""

DEPLOY_RECOMMENDER_SQL = f"""
WITH {RUN_CTES}
SELECT product_id, recommendations, version_id, run_id, git_sha
FROM served JOIN recommender_lists USING (version_id) WHERE model_name = 'recommender'"""
