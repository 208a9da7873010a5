-- HR numeric gaps filled with column means.
WITH t AS (SELECT "emp_id", "full_name", "dept", "job_title", "gender", "age", CASE WHEN isnan("salary") THEN NULL ELSE "salary" END AS "salary", CASE WHEN isnan("bonus") THEN NULL ELSE "bonus" END AS "bonus", CASE WHEN isnan("tenure_years") THEN NULL ELSE "tenure_years" END AS "tenure_years", CASE WHEN isnan("perf_score") THEN NULL ELSE "perf_score" END AS "perf_score", "remote", "hire_date", "manager_id", "office", "termination_date" FROM staff_roster) SELECT coalesce(CAST("emp_id" AS DOUBLE), (SELECT avg("emp_id") FROM t)) AS "emp_id", "full_name", "dept", "job_title", "gender", coalesce(CAST("age" AS DOUBLE), (SELECT avg("age") FROM t)) AS "age", coalesce(CAST("salary" AS DOUBLE), (SELECT avg("salary") FROM t)) AS "salary", coalesce(CAST("bonus" AS DOUBLE), (SELECT avg("bonus") FROM t)) AS "bonus", coalesce(CAST("tenure_years" AS DOUBLE), (SELECT avg("tenure_years") FROM t)) AS "tenure_years", coalesce(CAST("perf_score" AS DOUBLE), (SELECT avg("perf_score") FROM t)) AS "perf_score", "remote", "hire_date", coalesce(CAST("manager_id" AS DOUBLE), (SELECT avg("manager_id") FROM t)) AS "manager_id", "office", "termination_date" FROM t
