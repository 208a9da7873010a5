-- Spellings that differ from a commoner one only in case or outer white space.
WITH vals AS (SELECT 'txn_date' AS col, txn_date AS val FROM shop_txn WHERE txn_date IS NOT NULL
UNION ALL SELECT 'store_code' AS col, store_code AS val FROM shop_txn WHERE store_code IS NOT NULL
UNION ALL SELECT 'region' AS col, region AS val FROM shop_txn WHERE region IS NOT NULL
UNION ALL SELECT 'category' AS col, category AS val FROM shop_txn WHERE category IS NOT NULL
UNION ALL SELECT 'product' AS col, product AS val FROM shop_txn WHERE product IS NOT NULL
UNION ALL SELECT 'payment' AS col, payment AS val FROM shop_txn WHERE payment IS NOT NULL
UNION ALL SELECT 'channel' AS col, channel AS val FROM shop_txn WHERE channel IS NOT NULL
UNION ALL SELECT 'note' AS col, note AS val FROM shop_txn WHERE note IS NOT NULL),
counts AS (SELECT col, val, lower(trim(val, E' \t\r\n')) AS k, count(*) AS n FROM vals GROUP BY ALL),
best AS (SELECT *, first_value(val) OVER (PARTITION BY col, k ORDER BY n DESC, val) AS replacement FROM counts)
SELECT col, val, replacement, n FROM best WHERE val <> replacement
