-- The HR table as read back from its CSV export with type inference.
SELECT "emp_id", "full_name", "dept", "job_title", "gender", "age", "salary", "bonus", "tenure_years", "perf_score", CASE WHEN remote THEN 'True' WHEN NOT remote THEN 'False' END AS remote, "hire_date", "manager_id", "office", CAST(NULL AS DOUBLE) AS termination_date FROM staff_roster
