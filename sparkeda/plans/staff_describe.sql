-- Statistical summary of every numeric column of staff_roster: exact linear quartiles, 2 places.
WITH t AS (SELECT "emp_id", "full_name", "dept", "job_title", "gender", "age", CASE WHEN isnan("salary") THEN NULL ELSE "salary" END AS "salary", CASE WHEN isnan("bonus") THEN NULL ELSE "bonus" END AS "bonus", CASE WHEN isnan("tenure_years") THEN NULL ELSE "tenure_years" END AS "tenure_years", CASE WHEN isnan("perf_score") THEN NULL ELSE "perf_score" END AS "perf_score", "remote", "hire_date", "manager_id", "office", "termination_date" FROM staff_roster),
l AS (
  SELECT 0 AS i, CAST("emp_id" AS DOUBLE) AS v FROM t WHERE "emp_id" IS NOT NULL
  UNION ALL SELECT 1 AS i, CAST("age" AS DOUBLE) AS v FROM t WHERE "age" IS NOT NULL
  UNION ALL SELECT 2 AS i, CAST("salary" AS DOUBLE) AS v FROM t WHERE "salary" IS NOT NULL
  UNION ALL SELECT 3 AS i, CAST("bonus" AS DOUBLE) AS v FROM t WHERE "bonus" IS NOT NULL
  UNION ALL SELECT 4 AS i, CAST("tenure_years" AS DOUBLE) AS v FROM t WHERE "tenure_years" IS NOT NULL
  UNION ALL SELECT 5 AS i, CAST("perf_score" AS DOUBLE) AS v FROM t WHERE "perf_score" IS NOT NULL
  UNION ALL SELECT 6 AS i, CAST("manager_id" AS DOUBLE) AS v FROM t WHERE "manager_id" IS NOT NULL
),
nm AS (SELECT * FROM (VALUES (0, 'emp_id'), (1, 'age'), (2, 'salary'), (3, 'bonus'), (4, 'tenure_years'), (5, 'perf_score'), (6, 'manager_id')) AS nm(i, "column")),
a AS (SELECT i, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS mn,
             quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS mx
      FROM l GROUP BY i)
SELECT nm."column", CAST(coalesce(a.n, 0) AS BIGINT) AS "count", round_even((a.mean) * 100, 0) / 100 AS mean, round_even((a.std) * 100, 0) / 100 AS std,
       round_even((a.mn) * 100, 0) / 100 AS "min", round_even((a.q25) * 100, 0) / 100 AS q25, round_even((a.q50) * 100, 0) / 100 AS q50, round_even((a.q75) * 100, 0) / 100 AS q75, round_even((a.mx) * 100, 0) / 100 AS "max"
FROM nm LEFT JOIN a USING (i)
