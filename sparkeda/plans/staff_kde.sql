-- Gaussian density of every numeric HR column on 200 grid points.
WITH t AS (SELECT "emp_id", "full_name", "dept", "job_title", "gender", "age", CASE WHEN isnan("salary") THEN NULL ELSE "salary" END AS "salary", CASE WHEN isnan("bonus") THEN NULL ELSE "bonus" END AS "bonus", CASE WHEN isnan("tenure_years") THEN NULL ELSE "tenure_years" END AS "tenure_years", CASE WHEN isnan("perf_score") THEN NULL ELSE "perf_score" END AS "perf_score", "remote", "hire_date", "manager_id", "office", "termination_date" FROM staff_roster),
l AS (
  SELECT 0 AS i, CAST("emp_id" AS DOUBLE) AS v FROM t WHERE "emp_id" IS NOT NULL AND isfinite(CAST("emp_id" AS DOUBLE))
  UNION ALL SELECT 1 AS i, CAST("age" AS DOUBLE) AS v FROM t WHERE "age" IS NOT NULL AND isfinite(CAST("age" AS DOUBLE))
  UNION ALL SELECT 2 AS i, CAST("salary" AS DOUBLE) AS v FROM t WHERE "salary" IS NOT NULL AND isfinite(CAST("salary" AS DOUBLE))
  UNION ALL SELECT 3 AS i, CAST("bonus" AS DOUBLE) AS v FROM t WHERE "bonus" IS NOT NULL AND isfinite(CAST("bonus" AS DOUBLE))
  UNION ALL SELECT 4 AS i, CAST("tenure_years" AS DOUBLE) AS v FROM t WHERE "tenure_years" IS NOT NULL AND isfinite(CAST("tenure_years" AS DOUBLE))
  UNION ALL SELECT 5 AS i, CAST("perf_score" AS DOUBLE) AS v FROM t WHERE "perf_score" IS NOT NULL AND isfinite(CAST("perf_score" AS DOUBLE))
  UNION ALL SELECT 6 AS i, CAST("manager_id" AS DOUBLE) AS v FROM t WHERE "manager_id" IS NOT NULL AND isfinite(CAST("manager_id" AS DOUBLE))
),
nm AS (SELECT * FROM (VALUES (0, 'emp_id'), (1, 'age'), (2, 'salary'), (3, 'bonus'), (4, 'tenure_years'), (5, 'perf_score'), (6, 'manager_id')) AS nm(i, "column")),
s AS (SELECT i, count(*) AS n, min(v) AS mn, max(v) AS mx, stddev_samp(v) * pow(count(*), -0.2) AS h FROM l GROUP BY i HAVING count(*) >= 2),
g AS (SELECT s.i, s.n, s.h, k.generate_series AS k, s.mn + k.generate_series * ((s.mx - s.mn) / 199) AS x FROM s, generate_series(0, 199) AS k WHERE s.h > 0),
d AS (SELECT g.i, g.k, sum(exp(-0.5 * ((g.x - l.v) / g.h) * ((g.x - l.v) / g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density FROM g JOIN l USING (i) GROUP BY g.i, g.k, g.n, g.h)
SELECT nm."column", CAST(g.k AS INTEGER) AS point, g.x, d.density FROM g JOIN d USING (i, k) JOIN nm USING (i) JOIN s USING (i)
