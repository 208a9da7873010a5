-- Insight counts per kind for the survey export.
WITH x AS (WITH t AS (SELECT "response_id", "submitted_at", "store_code", "language", "age_band", "q_satisfaction", "q_recommend", "q_value", "q_staff", "visit_count", "would_return", "comment" FROM survey_responses),
p0 AS (
  SELECT 0 AS i, 1 AS j, 'response_id' AS f1, 'q_satisfaction' AS f2, corr(CAST("q_satisfaction" AS DOUBLE), CAST("response_id" AS DOUBLE)) AS r, regr_count(CAST("q_satisfaction" AS DOUBLE), CAST("response_id" AS DOUBLE)) AS n, var_samp(CASE WHEN "q_satisfaction" IS NOT NULL THEN CAST("response_id" AS DOUBLE) END) AS va, var_samp(CASE WHEN "response_id" IS NOT NULL THEN CAST("q_satisfaction" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 0 AS i, 2 AS j, 'response_id' AS f1, 'q_recommend' AS f2, corr(CAST("q_recommend" AS DOUBLE), CAST("response_id" AS DOUBLE)) AS r, regr_count(CAST("q_recommend" AS DOUBLE), CAST("response_id" AS DOUBLE)) AS n, var_samp(CASE WHEN "q_recommend" IS NOT NULL THEN CAST("response_id" AS DOUBLE) END) AS va, var_samp(CASE WHEN "response_id" IS NOT NULL THEN CAST("q_recommend" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 0 AS i, 3 AS j, 'response_id' AS f1, 'q_value' AS f2, corr(CAST("q_value" AS DOUBLE), CAST("response_id" AS DOUBLE)) AS r, regr_count(CAST("q_value" AS DOUBLE), CAST("response_id" AS DOUBLE)) AS n, var_samp(CASE WHEN "q_value" IS NOT NULL THEN CAST("response_id" AS DOUBLE) END) AS va, var_samp(CASE WHEN "response_id" IS NOT NULL THEN CAST("q_value" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 0 AS i, 4 AS j, 'response_id' AS f1, 'q_staff' AS f2, corr(CAST("q_staff" AS DOUBLE), CAST("response_id" AS DOUBLE)) AS r, regr_count(CAST("q_staff" AS DOUBLE), CAST("response_id" AS DOUBLE)) AS n, var_samp(CASE WHEN "q_staff" IS NOT NULL THEN CAST("response_id" AS DOUBLE) END) AS va, var_samp(CASE WHEN "response_id" IS NOT NULL THEN CAST("q_staff" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 0 AS i, 5 AS j, 'response_id' AS f1, 'visit_count' AS f2, corr(CAST("visit_count" AS DOUBLE), CAST("response_id" AS DOUBLE)) AS r, regr_count(CAST("visit_count" AS DOUBLE), CAST("response_id" AS DOUBLE)) AS n, var_samp(CASE WHEN "visit_count" IS NOT NULL THEN CAST("response_id" AS DOUBLE) END) AS va, var_samp(CASE WHEN "response_id" IS NOT NULL THEN CAST("visit_count" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 1 AS i, 2 AS j, 'q_satisfaction' AS f1, 'q_recommend' AS f2, corr(CAST("q_recommend" AS DOUBLE), CAST("q_satisfaction" AS DOUBLE)) AS r, regr_count(CAST("q_recommend" AS DOUBLE), CAST("q_satisfaction" AS DOUBLE)) AS n, var_samp(CASE WHEN "q_recommend" IS NOT NULL THEN CAST("q_satisfaction" AS DOUBLE) END) AS va, var_samp(CASE WHEN "q_satisfaction" IS NOT NULL THEN CAST("q_recommend" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 1 AS i, 3 AS j, 'q_satisfaction' AS f1, 'q_value' AS f2, corr(CAST("q_value" AS DOUBLE), CAST("q_satisfaction" AS DOUBLE)) AS r, regr_count(CAST("q_value" AS DOUBLE), CAST("q_satisfaction" AS DOUBLE)) AS n, var_samp(CASE WHEN "q_value" IS NOT NULL THEN CAST("q_satisfaction" AS DOUBLE) END) AS va, var_samp(CASE WHEN "q_satisfaction" IS NOT NULL THEN CAST("q_value" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 1 AS i, 4 AS j, 'q_satisfaction' AS f1, 'q_staff' AS f2, corr(CAST("q_staff" AS DOUBLE), CAST("q_satisfaction" AS DOUBLE)) AS r, regr_count(CAST("q_staff" AS DOUBLE), CAST("q_satisfaction" AS DOUBLE)) AS n, var_samp(CASE WHEN "q_staff" IS NOT NULL THEN CAST("q_satisfaction" AS DOUBLE) END) AS va, var_samp(CASE WHEN "q_satisfaction" IS NOT NULL THEN CAST("q_staff" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 1 AS i, 5 AS j, 'q_satisfaction' AS f1, 'visit_count' AS f2, corr(CAST("visit_count" AS DOUBLE), CAST("q_satisfaction" AS DOUBLE)) AS r, regr_count(CAST("visit_count" AS DOUBLE), CAST("q_satisfaction" AS DOUBLE)) AS n, var_samp(CASE WHEN "visit_count" IS NOT NULL THEN CAST("q_satisfaction" AS DOUBLE) END) AS va, var_samp(CASE WHEN "q_satisfaction" IS NOT NULL THEN CAST("visit_count" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 2 AS i, 3 AS j, 'q_recommend' AS f1, 'q_value' AS f2, corr(CAST("q_value" AS DOUBLE), CAST("q_recommend" AS DOUBLE)) AS r, regr_count(CAST("q_value" AS DOUBLE), CAST("q_recommend" AS DOUBLE)) AS n, var_samp(CASE WHEN "q_value" IS NOT NULL THEN CAST("q_recommend" AS DOUBLE) END) AS va, var_samp(CASE WHEN "q_recommend" IS NOT NULL THEN CAST("q_value" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 2 AS i, 4 AS j, 'q_recommend' AS f1, 'q_staff' AS f2, corr(CAST("q_staff" AS DOUBLE), CAST("q_recommend" AS DOUBLE)) AS r, regr_count(CAST("q_staff" AS DOUBLE), CAST("q_recommend" AS DOUBLE)) AS n, var_samp(CASE WHEN "q_staff" IS NOT NULL THEN CAST("q_recommend" AS DOUBLE) END) AS va, var_samp(CASE WHEN "q_recommend" IS NOT NULL THEN CAST("q_staff" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 2 AS i, 5 AS j, 'q_recommend' AS f1, 'visit_count' AS f2, corr(CAST("visit_count" AS DOUBLE), CAST("q_recommend" AS DOUBLE)) AS r, regr_count(CAST("visit_count" AS DOUBLE), CAST("q_recommend" AS DOUBLE)) AS n, var_samp(CASE WHEN "visit_count" IS NOT NULL THEN CAST("q_recommend" AS DOUBLE) END) AS va, var_samp(CASE WHEN "q_recommend" IS NOT NULL THEN CAST("visit_count" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 3 AS i, 4 AS j, 'q_value' AS f1, 'q_staff' AS f2, corr(CAST("q_staff" AS DOUBLE), CAST("q_value" AS DOUBLE)) AS r, regr_count(CAST("q_staff" AS DOUBLE), CAST("q_value" AS DOUBLE)) AS n, var_samp(CASE WHEN "q_staff" IS NOT NULL THEN CAST("q_value" AS DOUBLE) END) AS va, var_samp(CASE WHEN "q_value" IS NOT NULL THEN CAST("q_staff" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 3 AS i, 5 AS j, 'q_value' AS f1, 'visit_count' AS f2, corr(CAST("visit_count" AS DOUBLE), CAST("q_value" AS DOUBLE)) AS r, regr_count(CAST("visit_count" AS DOUBLE), CAST("q_value" AS DOUBLE)) AS n, var_samp(CASE WHEN "visit_count" IS NOT NULL THEN CAST("q_value" AS DOUBLE) END) AS va, var_samp(CASE WHEN "q_value" IS NOT NULL THEN CAST("visit_count" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 4 AS i, 5 AS j, 'q_staff' AS f1, 'visit_count' AS f2, corr(CAST("visit_count" AS DOUBLE), CAST("q_staff" AS DOUBLE)) AS r, regr_count(CAST("visit_count" AS DOUBLE), CAST("q_staff" AS DOUBLE)) AS n, var_samp(CASE WHEN "visit_count" IS NOT NULL THEN CAST("q_staff" AS DOUBLE) END) AS va, var_samp(CASE WHEN "q_staff" IS NOT NULL THEN CAST("visit_count" AS DOUBLE) END) AS vb FROM t
),
p AS (SELECT i, j, f1, f2, CASE WHEN n < 2 OR va = 0 OR vb = 0 OR va IS NULL OR vb IS NULL OR isnan(r) THEN NULL ELSE r END AS r FROM p0),
cv AS (
  SELECT 0 AS i, 'store_code' AS col, "store_code" AS v, count(*) AS n FROM t WHERE "store_code" IS NOT NULL GROUP BY "store_code"
  UNION ALL SELECT 1 AS i, 'language' AS col, "language" AS v, count(*) AS n FROM t WHERE "language" IS NOT NULL GROUP BY "language"
  UNION ALL SELECT 2 AS i, 'age_band' AS col, "age_band" AS v, count(*) AS n FROM t WHERE "age_band" IS NOT NULL GROUP BY "age_band"
  UNION ALL SELECT 3 AS i, 'comment' AS col, "comment" AS v, count(*) AS n FROM t WHERE "comment" IS NOT NULL GROUP BY "comment"
),
ins0 AS (
  SELECT 0 AS sec, i AS a, j AS b, CASE WHEN abs(r) > 0.7 THEN 'Strong' WHEN abs(r) > 0.4 THEN 'Moderate' ELSE 'Weak' END AS kind,
         f1 AS column_1, f2 AS column_2, CAST(NULL AS VARCHAR) AS "value", CASE WHEN r > 0 THEN 'Positive' ELSE 'Negative' END AS direction, r AS score
  FROM p WHERE r IS NOT NULL AND abs(r) > 0.1
  UNION ALL SELECT 1 AS sec, i AS a, 0 AS b, 'Category' AS kind, col AS column_1, CAST(NULL AS VARCHAR) AS column_2, v AS "value", CAST(NULL AS VARCHAR) AS direction, CAST(n AS DOUBLE) / (SELECT count(*) FROM t) * 100 AS score
  FROM (SELECT *, row_number() OVER (PARTITION BY i ORDER BY n DESC, v COLLATE "binary") AS rk FROM cv) WHERE rk = 1 AND CAST(n AS DOUBLE) / (SELECT count(*) FROM t) * 100 > 40
),
ins AS (SELECT * FROM ins0
  UNION ALL SELECT 2, 0, 0, 'None', NULL, NULL, NULL, NULL, NULL WHERE NOT EXISTS (SELECT 1 FROM ins0))
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY sec, a, b) AS INTEGER) AS seq, kind, column_1, column_2, "value", direction, score FROM ins))
SELECT CAST(count(*) AS BIGINT) AS total, CAST(count(*) FILTER (WHERE kind = 'Strong') AS BIGINT) AS strong,
       CAST(count(*) FILTER (WHERE kind = 'Moderate') AS BIGINT) AS moderate, CAST(count(*) FILTER (WHERE kind = 'Weak') AS BIGINT) AS weak,
       CAST(count(*) FILTER (WHERE kind = 'Category') AS BIGINT) AS category, CAST(count(*) FILTER (WHERE kind = 'None') AS BIGINT) AS "none"
FROM x
