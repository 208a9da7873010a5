-- Shape of the HR export and its column roles.
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(15 AS INTEGER) AS n_columns,
       CAST(7 AS INTEGER) AS n_numeric, CAST(7 AS INTEGER) AS n_categorical
FROM staff_roster
