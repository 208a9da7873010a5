-- Strong, moderate and weak trends among numeric HR column pairs.
WITH t AS (SELECT "emp_id", "full_name", "dept", "job_title", "gender", "age", CASE WHEN isnan("salary") THEN NULL ELSE "salary" END AS "salary", CASE WHEN isnan("bonus") THEN NULL ELSE "bonus" END AS "bonus", CASE WHEN isnan("tenure_years") THEN NULL ELSE "tenure_years" END AS "tenure_years", CASE WHEN isnan("perf_score") THEN NULL ELSE "perf_score" END AS "perf_score", "remote", "hire_date", "manager_id", "office", "termination_date" FROM staff_roster),
p0 AS (
  SELECT 0 AS i, 1 AS j, 'emp_id' AS f1, 'age' AS f2, corr(CAST("age" AS DOUBLE), CAST("emp_id" AS DOUBLE)) AS r, regr_count(CAST("age" AS DOUBLE), CAST("emp_id" AS DOUBLE)) AS n, var_samp(CASE WHEN "age" IS NOT NULL THEN CAST("emp_id" AS DOUBLE) END) AS va, var_samp(CASE WHEN "emp_id" IS NOT NULL THEN CAST("age" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 0 AS i, 2 AS j, 'emp_id' AS f1, 'salary' AS f2, corr(CAST("salary" AS DOUBLE), CAST("emp_id" AS DOUBLE)) AS r, regr_count(CAST("salary" AS DOUBLE), CAST("emp_id" AS DOUBLE)) AS n, var_samp(CASE WHEN "salary" IS NOT NULL THEN CAST("emp_id" AS DOUBLE) END) AS va, var_samp(CASE WHEN "emp_id" IS NOT NULL THEN CAST("salary" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 0 AS i, 3 AS j, 'emp_id' AS f1, 'bonus' AS f2, corr(CAST("bonus" AS DOUBLE), CAST("emp_id" AS DOUBLE)) AS r, regr_count(CAST("bonus" AS DOUBLE), CAST("emp_id" AS DOUBLE)) AS n, var_samp(CASE WHEN "bonus" IS NOT NULL THEN CAST("emp_id" AS DOUBLE) END) AS va, var_samp(CASE WHEN "emp_id" IS NOT NULL THEN CAST("bonus" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 0 AS i, 4 AS j, 'emp_id' AS f1, 'tenure_years' AS f2, corr(CAST("tenure_years" AS DOUBLE), CAST("emp_id" AS DOUBLE)) AS r, regr_count(CAST("tenure_years" AS DOUBLE), CAST("emp_id" AS DOUBLE)) AS n, var_samp(CASE WHEN "tenure_years" IS NOT NULL THEN CAST("emp_id" AS DOUBLE) END) AS va, var_samp(CASE WHEN "emp_id" IS NOT NULL THEN CAST("tenure_years" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 0 AS i, 5 AS j, 'emp_id' AS f1, 'perf_score' AS f2, corr(CAST("perf_score" AS DOUBLE), CAST("emp_id" AS DOUBLE)) AS r, regr_count(CAST("perf_score" AS DOUBLE), CAST("emp_id" AS DOUBLE)) AS n, var_samp(CASE WHEN "perf_score" IS NOT NULL THEN CAST("emp_id" AS DOUBLE) END) AS va, var_samp(CASE WHEN "emp_id" IS NOT NULL THEN CAST("perf_score" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 0 AS i, 6 AS j, 'emp_id' AS f1, 'manager_id' AS f2, corr(CAST("manager_id" AS DOUBLE), CAST("emp_id" AS DOUBLE)) AS r, regr_count(CAST("manager_id" AS DOUBLE), CAST("emp_id" AS DOUBLE)) AS n, var_samp(CASE WHEN "manager_id" IS NOT NULL THEN CAST("emp_id" AS DOUBLE) END) AS va, var_samp(CASE WHEN "emp_id" IS NOT NULL THEN CAST("manager_id" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 1 AS i, 2 AS j, 'age' AS f1, 'salary' AS f2, corr(CAST("salary" AS DOUBLE), CAST("age" AS DOUBLE)) AS r, regr_count(CAST("salary" AS DOUBLE), CAST("age" AS DOUBLE)) AS n, var_samp(CASE WHEN "salary" IS NOT NULL THEN CAST("age" AS DOUBLE) END) AS va, var_samp(CASE WHEN "age" IS NOT NULL THEN CAST("salary" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 1 AS i, 3 AS j, 'age' AS f1, 'bonus' AS f2, corr(CAST("bonus" AS DOUBLE), CAST("age" AS DOUBLE)) AS r, regr_count(CAST("bonus" AS DOUBLE), CAST("age" AS DOUBLE)) AS n, var_samp(CASE WHEN "bonus" IS NOT NULL THEN CAST("age" AS DOUBLE) END) AS va, var_samp(CASE WHEN "age" IS NOT NULL THEN CAST("bonus" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 1 AS i, 4 AS j, 'age' AS f1, 'tenure_years' AS f2, corr(CAST("tenure_years" AS DOUBLE), CAST("age" AS DOUBLE)) AS r, regr_count(CAST("tenure_years" AS DOUBLE), CAST("age" AS DOUBLE)) AS n, var_samp(CASE WHEN "tenure_years" IS NOT NULL THEN CAST("age" AS DOUBLE) END) AS va, var_samp(CASE WHEN "age" IS NOT NULL THEN CAST("tenure_years" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 1 AS i, 5 AS j, 'age' AS f1, 'perf_score' AS f2, corr(CAST("perf_score" AS DOUBLE), CAST("age" AS DOUBLE)) AS r, regr_count(CAST("perf_score" AS DOUBLE), CAST("age" AS DOUBLE)) AS n, var_samp(CASE WHEN "perf_score" IS NOT NULL THEN CAST("age" AS DOUBLE) END) AS va, var_samp(CASE WHEN "age" IS NOT NULL THEN CAST("perf_score" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 1 AS i, 6 AS j, 'age' AS f1, 'manager_id' AS f2, corr(CAST("manager_id" AS DOUBLE), CAST("age" AS DOUBLE)) AS r, regr_count(CAST("manager_id" AS DOUBLE), CAST("age" AS DOUBLE)) AS n, var_samp(CASE WHEN "manager_id" IS NOT NULL THEN CAST("age" AS DOUBLE) END) AS va, var_samp(CASE WHEN "age" IS NOT NULL THEN CAST("manager_id" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 2 AS i, 3 AS j, 'salary' AS f1, 'bonus' AS f2, corr(CAST("bonus" AS DOUBLE), CAST("salary" AS DOUBLE)) AS r, regr_count(CAST("bonus" AS DOUBLE), CAST("salary" AS DOUBLE)) AS n, var_samp(CASE WHEN "bonus" IS NOT NULL THEN CAST("salary" AS DOUBLE) END) AS va, var_samp(CASE WHEN "salary" IS NOT NULL THEN CAST("bonus" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 2 AS i, 4 AS j, 'salary' AS f1, 'tenure_years' AS f2, corr(CAST("tenure_years" AS DOUBLE), CAST("salary" AS DOUBLE)) AS r, regr_count(CAST("tenure_years" AS DOUBLE), CAST("salary" AS DOUBLE)) AS n, var_samp(CASE WHEN "tenure_years" IS NOT NULL THEN CAST("salary" AS DOUBLE) END) AS va, var_samp(CASE WHEN "salary" IS NOT NULL THEN CAST("tenure_years" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 2 AS i, 5 AS j, 'salary' AS f1, 'perf_score' AS f2, corr(CAST("perf_score" AS DOUBLE), CAST("salary" AS DOUBLE)) AS r, regr_count(CAST("perf_score" AS DOUBLE), CAST("salary" AS DOUBLE)) AS n, var_samp(CASE WHEN "perf_score" IS NOT NULL THEN CAST("salary" AS DOUBLE) END) AS va, var_samp(CASE WHEN "salary" IS NOT NULL THEN CAST("perf_score" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 2 AS i, 6 AS j, 'salary' AS f1, 'manager_id' AS f2, corr(CAST("manager_id" AS DOUBLE), CAST("salary" AS DOUBLE)) AS r, regr_count(CAST("manager_id" AS DOUBLE), CAST("salary" AS DOUBLE)) AS n, var_samp(CASE WHEN "manager_id" IS NOT NULL THEN CAST("salary" AS DOUBLE) END) AS va, var_samp(CASE WHEN "salary" IS NOT NULL THEN CAST("manager_id" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 3 AS i, 4 AS j, 'bonus' AS f1, 'tenure_years' AS f2, corr(CAST("tenure_years" AS DOUBLE), CAST("bonus" AS DOUBLE)) AS r, regr_count(CAST("tenure_years" AS DOUBLE), CAST("bonus" AS DOUBLE)) AS n, var_samp(CASE WHEN "tenure_years" IS NOT NULL THEN CAST("bonus" AS DOUBLE) END) AS va, var_samp(CASE WHEN "bonus" IS NOT NULL THEN CAST("tenure_years" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 3 AS i, 5 AS j, 'bonus' AS f1, 'perf_score' AS f2, corr(CAST("perf_score" AS DOUBLE), CAST("bonus" AS DOUBLE)) AS r, regr_count(CAST("perf_score" AS DOUBLE), CAST("bonus" AS DOUBLE)) AS n, var_samp(CASE WHEN "perf_score" IS NOT NULL THEN CAST("bonus" AS DOUBLE) END) AS va, var_samp(CASE WHEN "bonus" IS NOT NULL THEN CAST("perf_score" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 3 AS i, 6 AS j, 'bonus' AS f1, 'manager_id' AS f2, corr(CAST("manager_id" AS DOUBLE), CAST("bonus" AS DOUBLE)) AS r, regr_count(CAST("manager_id" AS DOUBLE), CAST("bonus" AS DOUBLE)) AS n, var_samp(CASE WHEN "manager_id" IS NOT NULL THEN CAST("bonus" AS DOUBLE) END) AS va, var_samp(CASE WHEN "bonus" IS NOT NULL THEN CAST("manager_id" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 4 AS i, 5 AS j, 'tenure_years' AS f1, 'perf_score' AS f2, corr(CAST("perf_score" AS DOUBLE), CAST("tenure_years" AS DOUBLE)) AS r, regr_count(CAST("perf_score" AS DOUBLE), CAST("tenure_years" AS DOUBLE)) AS n, var_samp(CASE WHEN "perf_score" IS NOT NULL THEN CAST("tenure_years" AS DOUBLE) END) AS va, var_samp(CASE WHEN "tenure_years" IS NOT NULL THEN CAST("perf_score" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 4 AS i, 6 AS j, 'tenure_years' AS f1, 'manager_id' AS f2, corr(CAST("manager_id" AS DOUBLE), CAST("tenure_years" AS DOUBLE)) AS r, regr_count(CAST("manager_id" AS DOUBLE), CAST("tenure_years" AS DOUBLE)) AS n, var_samp(CASE WHEN "manager_id" IS NOT NULL THEN CAST("tenure_years" AS DOUBLE) END) AS va, var_samp(CASE WHEN "tenure_years" IS NOT NULL THEN CAST("manager_id" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 5 AS i, 6 AS j, 'perf_score' AS f1, 'manager_id' AS f2, corr(CAST("manager_id" AS DOUBLE), CAST("perf_score" AS DOUBLE)) AS r, regr_count(CAST("manager_id" AS DOUBLE), CAST("perf_score" AS DOUBLE)) AS n, var_samp(CASE WHEN "manager_id" IS NOT NULL THEN CAST("perf_score" AS DOUBLE) END) AS va, var_samp(CASE WHEN "perf_score" IS NOT NULL THEN CAST("manager_id" AS DOUBLE) END) AS vb FROM t
),
p AS (SELECT i, j, f1, f2, CASE WHEN n < 2 OR va = 0 OR vb = 0 OR va IS NULL OR vb IS NULL OR isnan(r) THEN NULL ELSE r END AS r FROM p0),
cv AS (
  SELECT 0 AS i, 'full_name' AS col, "full_name" AS v, count(*) AS n FROM t WHERE "full_name" IS NOT NULL GROUP BY "full_name"
  UNION ALL SELECT 1 AS i, 'dept' AS col, "dept" AS v, count(*) AS n FROM t WHERE "dept" IS NOT NULL GROUP BY "dept"
  UNION ALL SELECT 2 AS i, 'job_title' AS col, "job_title" AS v, count(*) AS n FROM t WHERE "job_title" IS NOT NULL GROUP BY "job_title"
  UNION ALL SELECT 3 AS i, 'gender' AS col, "gender" AS v, count(*) AS n FROM t WHERE "gender" IS NOT NULL GROUP BY "gender"
  UNION ALL SELECT 4 AS i, 'hire_date' AS col, "hire_date" AS v, count(*) AS n FROM t WHERE "hire_date" IS NOT NULL GROUP BY "hire_date"
  UNION ALL SELECT 5 AS i, 'office' AS col, "office" AS v, count(*) AS n FROM t WHERE "office" IS NOT NULL GROUP BY "office"
  UNION ALL SELECT 6 AS i, 'termination_date' AS col, "termination_date" AS v, count(*) AS n FROM t WHERE "termination_date" IS NOT NULL GROUP BY "termination_date"
),
ins0 AS (
  SELECT 0 AS sec, i AS a, j AS b, CASE WHEN abs(r) > 0.7 THEN 'Strong' WHEN abs(r) > 0.4 THEN 'Moderate' ELSE 'Weak' END AS kind,
         f1 AS column_1, f2 AS column_2, CAST(NULL AS VARCHAR) AS "value", CASE WHEN r > 0 THEN 'Positive' ELSE 'Negative' END AS direction, r AS score
  FROM p WHERE r IS NOT NULL AND abs(r) > 0.1
),
ins AS (SELECT * FROM ins0)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY sec, a, b) AS INTEGER) AS seq, kind, column_1, column_2, "value", direction, score FROM ins)
