-- HR columns with gaps and the size of each gap.
WITH t AS (SELECT "emp_id", "full_name", "dept", "job_title", "gender", "age", CASE WHEN isnan("salary") THEN NULL ELSE "salary" END AS "salary", CASE WHEN isnan("bonus") THEN NULL ELSE "bonus" END AS "bonus", CASE WHEN isnan("tenure_years") THEN NULL ELSE "tenure_years" END AS "tenure_years", CASE WHEN isnan("perf_score") THEN NULL ELSE "perf_score" END AS "perf_score", "remote", "hire_date", "manager_id", "office", "termination_date" FROM staff_roster)
SELECT * FROM (
  SELECT 'emp_id' AS "column", CAST(count(*) - count("emp_id") AS BIGINT) AS missing_count, round_even((CAST(count(*) - count("emp_id") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS missing_pct FROM t
  UNION ALL SELECT 'full_name' AS "column", CAST(count(*) - count("full_name") AS BIGINT) AS missing_count, round_even((CAST(count(*) - count("full_name") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS missing_pct FROM t
  UNION ALL SELECT 'dept' AS "column", CAST(count(*) - count("dept") AS BIGINT) AS missing_count, round_even((CAST(count(*) - count("dept") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS missing_pct FROM t
  UNION ALL SELECT 'job_title' AS "column", CAST(count(*) - count("job_title") AS BIGINT) AS missing_count, round_even((CAST(count(*) - count("job_title") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS missing_pct FROM t
  UNION ALL SELECT 'gender' AS "column", CAST(count(*) - count("gender") AS BIGINT) AS missing_count, round_even((CAST(count(*) - count("gender") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS missing_pct FROM t
  UNION ALL SELECT 'age' AS "column", CAST(count(*) - count("age") AS BIGINT) AS missing_count, round_even((CAST(count(*) - count("age") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS missing_pct FROM t
  UNION ALL SELECT 'salary' AS "column", CAST(count(*) - count("salary") AS BIGINT) AS missing_count, round_even((CAST(count(*) - count("salary") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS missing_pct FROM t
  UNION ALL SELECT 'bonus' AS "column", CAST(count(*) - count("bonus") AS BIGINT) AS missing_count, round_even((CAST(count(*) - count("bonus") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS missing_pct FROM t
  UNION ALL SELECT 'tenure_years' AS "column", CAST(count(*) - count("tenure_years") AS BIGINT) AS missing_count, round_even((CAST(count(*) - count("tenure_years") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS missing_pct FROM t
  UNION ALL SELECT 'perf_score' AS "column", CAST(count(*) - count("perf_score") AS BIGINT) AS missing_count, round_even((CAST(count(*) - count("perf_score") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS missing_pct FROM t
  UNION ALL SELECT 'remote' AS "column", CAST(count(*) - count("remote") AS BIGINT) AS missing_count, round_even((CAST(count(*) - count("remote") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS missing_pct FROM t
  UNION ALL SELECT 'hire_date' AS "column", CAST(count(*) - count("hire_date") AS BIGINT) AS missing_count, round_even((CAST(count(*) - count("hire_date") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS missing_pct FROM t
  UNION ALL SELECT 'manager_id' AS "column", CAST(count(*) - count("manager_id") AS BIGINT) AS missing_count, round_even((CAST(count(*) - count("manager_id") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS missing_pct FROM t
  UNION ALL SELECT 'office' AS "column", CAST(count(*) - count("office") AS BIGINT) AS missing_count, round_even((CAST(count(*) - count("office") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS missing_pct FROM t
  UNION ALL SELECT 'termination_date' AS "column", CAST(count(*) - count("termination_date") AS BIGINT) AS missing_count, round_even((CAST(count(*) - count("termination_date") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS missing_pct FROM t
) WHERE missing_count > 0
