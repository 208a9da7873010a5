-- Type, present count and missing share of every transaction column.
WITH t AS (SELECT "txn_id", "txn_date", "loaded_at", "store_code", "region", "category", "product", "customer_id", "quantity", CASE WHEN isnan("unit_price") THEN NULL ELSE "unit_price" END AS "unit_price", CASE WHEN isnan("discount_pct") THEN NULL ELSE "discount_pct" END AS "discount_pct", CASE WHEN isnan("revenue") THEN NULL ELSE "revenue" END AS "revenue", CASE WHEN isnan("cost") THEN NULL ELSE "cost" END AS "cost", "payment", "channel", "customer_age", CASE WHEN isnan("rating") THEN NULL ELSE "rating" END AS "rating", "returned", "note" FROM shop_txn)
  SELECT 'txn_id' AS "column", 'bigint' AS data_type, CAST(count("txn_id") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("txn_id") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'txn_date' AS "column", 'string' AS data_type, CAST(count("txn_date") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("txn_date") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'loaded_at' AS "column", 'timestamp_ntz' AS data_type, CAST(count("loaded_at") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("loaded_at") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'store_code' AS "column", 'string' AS data_type, CAST(count("store_code") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("store_code") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'region' AS "column", 'string' AS data_type, CAST(count("region") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("region") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'category' AS "column", 'string' AS data_type, CAST(count("category") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("category") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'product' AS "column", 'string' AS data_type, CAST(count("product") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("product") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'customer_id' AS "column", 'bigint' AS data_type, CAST(count("customer_id") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("customer_id") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'quantity' AS "column", 'bigint' AS data_type, CAST(count("quantity") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("quantity") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'unit_price' AS "column", 'double' AS data_type, CAST(count("unit_price") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("unit_price") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'discount_pct' AS "column", 'double' AS data_type, CAST(count("discount_pct") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("discount_pct") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'revenue' AS "column", 'double' AS data_type, CAST(count("revenue") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("revenue") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'cost' AS "column", 'double' AS data_type, CAST(count("cost") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("cost") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'payment' AS "column", 'string' AS data_type, CAST(count("payment") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("payment") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'channel' AS "column", 'string' AS data_type, CAST(count("channel") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("channel") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'customer_age' AS "column", 'bigint' AS data_type, CAST(count("customer_age") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("customer_age") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'rating' AS "column", 'double' AS data_type, CAST(count("rating") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("rating") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'returned' AS "column", 'boolean' AS data_type, CAST(count("returned") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("returned") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'note' AS "column", 'string' AS data_type, CAST(count("note") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("note") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
