-- Interquartile range and 1.5-IQR fences of every numeric survey column.
WITH t AS (SELECT "response_id", "submitted_at", "store_code", "language", "age_band", "q_satisfaction", "q_recommend", "q_value", "q_staff", "visit_count", "would_return", "comment" FROM survey_responses),
l AS (
  SELECT 0 AS i, CAST("response_id" AS DOUBLE) AS v FROM t WHERE "response_id" IS NOT NULL
  UNION ALL SELECT 1 AS i, CAST("q_satisfaction" AS DOUBLE) AS v FROM t WHERE "q_satisfaction" IS NOT NULL
  UNION ALL SELECT 2 AS i, CAST("q_recommend" AS DOUBLE) AS v FROM t WHERE "q_recommend" IS NOT NULL
  UNION ALL SELECT 3 AS i, CAST("q_value" AS DOUBLE) AS v FROM t WHERE "q_value" IS NOT NULL
  UNION ALL SELECT 4 AS i, CAST("q_staff" AS DOUBLE) AS v FROM t WHERE "q_staff" IS NOT NULL
  UNION ALL SELECT 5 AS i, CAST("visit_count" AS DOUBLE) AS v FROM t WHERE "visit_count" IS NOT NULL
),
nm AS (SELECT * FROM (VALUES (0, 'response_id'), (1, 'q_satisfaction'), (2, 'q_recommend'), (3, 'q_value'), (4, 'q_staff'), (5, 'visit_count')) AS nm(i, "column")),
f AS (SELECT i, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM l GROUP BY i)
SELECT nm."column", f.q1, f.q3, f.q3 - f.q1 AS iqr, f.q1 - 1.5 * (f.q3 - f.q1) AS lower, f.q3 + 1.5 * (f.q3 - f.q1) AS upper
FROM nm LEFT JOIN f USING (i)
