-- The ten most strongly correlated pairs of numeric survey columns.
WITH t AS (SELECT "response_id", "submitted_at", "store_code", "language", "age_band", "q_satisfaction", "q_recommend", "q_value", "q_staff", "visit_count", "would_return", "comment" FROM survey_responses),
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
r AS (SELECT *, row_number() OVER (ORDER BY abs(r) DESC, i, j) AS rk FROM p WHERE r IS NOT NULL)
SELECT CAST(rk AS INTEGER) AS "rank", f1 AS feature_1, f2 AS feature_2, round_even((r) * 1000, 0) / 1000 AS correlation FROM r WHERE rk <= 10
