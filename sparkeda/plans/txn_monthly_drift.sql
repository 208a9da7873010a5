-- Missing share and new text values of every column in each load month.
WITH cells AS (SELECT strftime(loaded_at, '%Y-%m') AS month, 'txn_id' AS col, (txn_id IS NOT NULL) AS there, NULL AS val, false AS is_text FROM shop_txn
UNION ALL SELECT strftime(loaded_at, '%Y-%m') AS month, 'txn_date' AS col, (txn_date IS NOT NULL) AS there, txn_date AS val, true AS is_text FROM shop_txn
UNION ALL SELECT strftime(loaded_at, '%Y-%m') AS month, 'loaded_at' AS col, (loaded_at IS NOT NULL) AS there, NULL AS val, false AS is_text FROM shop_txn
UNION ALL SELECT strftime(loaded_at, '%Y-%m') AS month, 'store_code' AS col, (store_code IS NOT NULL) AS there, store_code AS val, true AS is_text FROM shop_txn
UNION ALL SELECT strftime(loaded_at, '%Y-%m') AS month, 'region' AS col, (region IS NOT NULL) AS there, region AS val, true AS is_text FROM shop_txn
UNION ALL SELECT strftime(loaded_at, '%Y-%m') AS month, 'category' AS col, (category IS NOT NULL) AS there, category AS val, true AS is_text FROM shop_txn
UNION ALL SELECT strftime(loaded_at, '%Y-%m') AS month, 'product' AS col, (product IS NOT NULL) AS there, product AS val, true AS is_text FROM shop_txn
UNION ALL SELECT strftime(loaded_at, '%Y-%m') AS month, 'customer_id' AS col, (customer_id IS NOT NULL) AS there, NULL AS val, false AS is_text FROM shop_txn
UNION ALL SELECT strftime(loaded_at, '%Y-%m') AS month, 'quantity' AS col, (quantity IS NOT NULL) AS there, NULL AS val, false AS is_text FROM shop_txn
UNION ALL SELECT strftime(loaded_at, '%Y-%m') AS month, 'unit_price' AS col, (unit_price IS NOT NULL AND NOT isnan(unit_price)) AS there, NULL AS val, false AS is_text FROM shop_txn
UNION ALL SELECT strftime(loaded_at, '%Y-%m') AS month, 'discount_pct' AS col, (discount_pct IS NOT NULL AND NOT isnan(discount_pct)) AS there, NULL AS val, false AS is_text FROM shop_txn
UNION ALL SELECT strftime(loaded_at, '%Y-%m') AS month, 'revenue' AS col, (revenue IS NOT NULL AND NOT isnan(revenue)) AS there, NULL AS val, false AS is_text FROM shop_txn
UNION ALL SELECT strftime(loaded_at, '%Y-%m') AS month, 'cost' AS col, (cost IS NOT NULL AND NOT isnan(cost)) AS there, NULL AS val, false AS is_text FROM shop_txn
UNION ALL SELECT strftime(loaded_at, '%Y-%m') AS month, 'payment' AS col, (payment IS NOT NULL) AS there, payment AS val, true AS is_text FROM shop_txn
UNION ALL SELECT strftime(loaded_at, '%Y-%m') AS month, 'channel' AS col, (channel IS NOT NULL) AS there, channel AS val, true AS is_text FROM shop_txn
UNION ALL SELECT strftime(loaded_at, '%Y-%m') AS month, 'customer_age' AS col, (customer_age IS NOT NULL) AS there, NULL AS val, false AS is_text FROM shop_txn
UNION ALL SELECT strftime(loaded_at, '%Y-%m') AS month, 'rating' AS col, (rating IS NOT NULL AND NOT isnan(rating)) AS there, NULL AS val, false AS is_text FROM shop_txn
UNION ALL SELECT strftime(loaded_at, '%Y-%m') AS month, 'returned' AS col, (returned IS NOT NULL) AS there, NULL AS val, false AS is_text FROM shop_txn
UNION ALL SELECT strftime(loaded_at, '%Y-%m') AS month, 'note' AS col, (note IS NOT NULL) AS there, note AS val, true AS is_text FROM shop_txn),
months AS (SELECT month, col, is_text, count(*) AS n_rows, count(*) FILTER (NOT there) * 1.0::DOUBLE / count(*) * 100 AS missing_pct FROM cells GROUP BY ALL),
firsts AS (SELECT col, val, min(month) AS month FROM cells WHERE val IS NOT NULL GROUP BY ALL),
fresh AS (SELECT col, month, count(*) AS n FROM firsts GROUP BY ALL)
SELECT month, col, n_rows, missing_pct, lag(missing_pct) OVER (PARTITION BY col ORDER BY month), CASE WHEN is_text THEN coalesce(n, 0) END
FROM months LEFT JOIN fresh USING (col, month)
