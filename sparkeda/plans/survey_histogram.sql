-- Equal-width bin counts of every numeric survey column, automatic bin rule.
WITH t AS (SELECT "response_id", "submitted_at", "store_code", "language", "age_band", "q_satisfaction", "q_recommend", "q_value", "q_staff", "visit_count", "would_return", "comment" FROM survey_responses),
l AS (
  SELECT 0 AS i, CAST("response_id" AS DOUBLE) AS v FROM t WHERE "response_id" IS NOT NULL AND isfinite(CAST("response_id" AS DOUBLE))
  UNION ALL SELECT 1 AS i, CAST("q_satisfaction" AS DOUBLE) AS v FROM t WHERE "q_satisfaction" IS NOT NULL AND isfinite(CAST("q_satisfaction" AS DOUBLE))
  UNION ALL SELECT 2 AS i, CAST("q_recommend" AS DOUBLE) AS v FROM t WHERE "q_recommend" IS NOT NULL AND isfinite(CAST("q_recommend" AS DOUBLE))
  UNION ALL SELECT 3 AS i, CAST("q_value" AS DOUBLE) AS v FROM t WHERE "q_value" IS NOT NULL AND isfinite(CAST("q_value" AS DOUBLE))
  UNION ALL SELECT 4 AS i, CAST("q_staff" AS DOUBLE) AS v FROM t WHERE "q_staff" IS NOT NULL AND isfinite(CAST("q_staff" AS DOUBLE))
  UNION ALL SELECT 5 AS i, CAST("visit_count" AS DOUBLE) AS v FROM t WHERE "visit_count" IS NOT NULL AND isfinite(CAST("visit_count" AS DOUBLE))
),
nm AS (SELECT * FROM (VALUES (0, 'response_id'), (1, 'q_satisfaction'), (2, 'q_recommend'), (3, 'q_value'), (4, 'q_staff'), (5, 'visit_count')) AS nm(i, "column")),
it AS (SELECT * FROM (VALUES (0, true), (1, true), (2, true), (3, true), (4, true), (5, true)) AS x(i, integral)),
s0 AS (SELECT i, count(*) AS n, min(v) AS mn, max(v) AS mx, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM l GROUP BY i),
s1 AS (SELECT s0.*, it.integral, least(greatest(2 * (q3 - q1) * pow(n, -1.0 / 3), (mx - mn) / (2 * sqrt(n))), (mx - mn) / (log2(n) + 1)) AS w0 FROM s0 JOIN it USING (i)),
s AS (SELECT *, CASE WHEN mx - mn = 0 THEN 1 ELSE CAST(ceil((mx - mn) / CASE WHEN integral AND w0 < 1 THEN 1.0 ELSE w0 END) AS INTEGER) END AS bins FROM s1),
g AS (SELECT s.i, s.mn, s.mx, s.bins, CAST(b.generate_series AS INTEGER) AS bin FROM s, generate_series(0, s.bins - 1) AS b),
c AS (SELECT l.i, CAST(CASE WHEN s.mx - s.mn = 0 THEN 0 ELSE least(floor((l.v - s.mn) / (s.mx - s.mn) * s.bins), s.bins - 1) END AS INTEGER) AS bin, count(*) AS n
      FROM l JOIN s USING (i) GROUP BY 1, 2)
SELECT nm."column", g.bin, g.mn + g.bin * ((g.mx - g.mn) / g.bins) AS lower, g.mn + (g.bin + 1) * ((g.mx - g.mn) / g.bins) AS upper, CAST(coalesce(c.n, 0) AS BIGINT) AS "count"
FROM g JOIN nm USING (i) LEFT JOIN c USING (i, bin)
