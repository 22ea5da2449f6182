"""DuckDB reference queries for the reports on stored classifiers."""

from reviewloom.queries.text_sql import TOKENS

# Scores a texts(text) table of distinct texts with every stored model version.
SCORING_CTES = f"""
classes AS (SELECT *, row_number() OVER (PARTITION BY version_id ORDER BY label) AS class_no FROM classifier_classes),
features AS (
    SELECT text, version_id, weights, count(*) * idf AS raw
    FROM (SELECT text, unnest({TOKENS}) AS term FROM texts) JOIN classifier_terms USING (term)
    GROUP BY text, version_id, term, idf, weights
),
products AS (
    SELECT text, version_id, label, sum(raw * weights[class_no]) / sqrt(sum(raw * raw)) AS product
    FROM features JOIN classes USING (version_id) GROUP BY text, version_id, label
),
scores AS (
    SELECT text, version_id, label, intercept + coalesce(product, 0) AS score
    FROM (SELECT text, unnest((SELECT list(classes) FROM classes), recursive := true) FROM texts)
    LEFT JOIN products USING (text, version_id, label)
),
all_probabilities AS (
    SELECT text, version_id, label, exp(score) / sum(exp(score)) OVER (PARTITION BY text, version_id) AS probability,
        row_number() OVER (PARTITION BY text, version_id ORDER BY score DESC, label) = 1 AS is_best
    FROM scores
),
probabilities AS (SELECT * FROM all_probabilities WHERE version_id = (SELECT max(version_id) FROM classes))"""

REVIEW_SCORING_CTES = f"""
texts AS (SELECT DISTINCT text FROM reviews WHERE text IS NOT NULL), {SCORING_CTES},
predicted AS (
    SELECT review_id, text, cat1, label AS prediction, probability
    FROM reviews JOIN probabilities USING (text) WHERE is_best
),
labelled AS (SELECT * FROM predicted WHERE cat1 IS NOT NULL)"""

PREDICT_CATEGORY_SQL = f"WITH {REVIEW_SCORING_CTES} SELECT review_id, prediction, probability FROM predicted"

CONFUSION_MATRIX_SQL = f"""
WITH {REVIEW_SCORING_CTES},
occurring AS (SELECT cat1 FROM labelled UNION SELECT prediction FROM labelled),
grid AS (SELECT cat1, unnest((SELECT list(cat1) FROM occurring)) AS prediction FROM occurring)
SELECT cat1, prediction, count(review_id) AS n_rows,
    coalesce(n_rows / nullif(sum(n_rows) OVER (PARTITION BY cat1), 0), 0) AS row_share
FROM grid LEFT JOIN labelled USING (cat1, prediction) GROUP BY cat1, prediction"""

CLASSIFICATION_METRICS_SQL = f"""
WITH {REVIEW_SCORING_CTES},
per_label AS (
    SELECT cat1, avg((cat1 = prediction)::INT) AS recall,
        coalesce((SELECT avg((other.cat1 = own.cat1)::INT) FROM labelled other WHERE prediction = own.cat1), 0) AS prec
    FROM labelled own GROUP BY cat1
)
SELECT count(*) AS n_rows, avg((cat1 = prediction)::INT) AS accuracy, avg(prec) AS weighted_precision,
    avg(recall) AS weighted_recall, avg(coalesce(2 * prec * recall / nullif(prec + recall, 0), 0)) AS weighted_f1,
    avg(-ln(greatest(coalesce(given.probability, 0), 1e-15))) AS log_loss
FROM labelled JOIN per_label USING (cat1)
LEFT JOIN probabilities given ON given.text = labelled.text AND given.label = cat1"""

PAIRWISE_ROC_AUC_SQL = f"""
WITH {REVIEW_SCORING_CTES},
ranked AS (
    SELECT label, cat1, round(probability, 9) AS p, count(*) AS n FROM reviews JOIN probabilities USING (text)
    WHERE cat1 IN (SELECT label FROM probabilities) GROUP BY ALL
),
duels AS (
    SELECT own.cat1 AS own, rival.cat1 AS rival,
        sum(own.n * rival.n * (sign(own.p - rival.p) + 1) / 2) / sum(own.n * rival.n) AS auc
    FROM ranked own JOIN ranked rival USING (label) WHERE own.cat1 = label GROUP BY ALL
),
pairs AS (
    SELECT a.own AS label_a, a.rival AS label_b, (SELECT count(*) FROM labelled WHERE cat1 IN (a.own, b.own)) AS n_rows,
        a.auc AS auc_a, b.auc AS auc_b, (a.auc + b.auc) / 2 AS auc
    FROM duels a JOIN duels b ON a.own = b.rival AND a.rival = b.own WHERE a.own < a.rival
)
SELECT *, sum(auc * n_rows) OVER () / sum(n_rows) OVER () AS overall_auc FROM pairs"""

PRODUCT_CATEGORY_VOTES_SQL = f"""
WITH {REVIEW_SCORING_CTES},
votes AS (
    SELECT product_id, count(*) AS n_texts, label AS prediction, avg(probability) AS probability
    FROM reviews JOIN probabilities USING (text) WHERE product_id IS NOT NULL GROUP BY product_id, label
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY avg(probability) DESC, label) = 1
),
given AS (
    SELECT product_id, cat1 AS given_label FROM reviews WHERE text IS NOT NULL AND cat1 IS NOT NULL
    GROUP BY product_id, cat1 QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, cat1) = 1
)
SELECT *,
    CASE WHEN given_label IS NULL THEN 'unlabelled' WHEN given_label = prediction THEN 'agrees' ELSE 'differs' END
    AS verdict
FROM votes LEFT JOIN given USING (product_id)"""

COMPARE_CLASSIFIER_VERSIONS_SQL = f"""
WITH {REVIEW_SCORING_CTES},
answers AS (
    SELECT version_id, cat1, label, lag(label) OVER (PARTITION BY review_id ORDER BY version_id) AS earlier
    FROM reviews JOIN all_probabilities USING (text) WHERE is_best AND cat1 IS NOT NULL
)
SELECT version_id, count(cat1) AS n_rows, count(*) FILTER (label = cat1) AS n_correct,
    n_correct / nullif(n_rows, 0) AS accuracy,
    CASE WHEN version_id > min(version_id) OVER () THEN count(*) FILTER (label <> earlier) END AS n_changed
FROM (SELECT DISTINCT version_id FROM classes) LEFT JOIN answers USING (version_id) GROUP BY version_id"""
