-- Each pair of numeric transaction columns once, with r and |r|.
WITH t AS (SELECT "txn_id", "txn_date", "loaded_at", "store_code", "region", "category", "product", "customer_id", "quantity", CASE WHEN isnan("unit_price") THEN NULL ELSE "unit_price" END AS "unit_price", CASE WHEN isnan("discount_pct") THEN NULL ELSE "discount_pct" END AS "discount_pct", CASE WHEN isnan("revenue") THEN NULL ELSE "revenue" END AS "revenue", CASE WHEN isnan("cost") THEN NULL ELSE "cost" END AS "cost", "payment", "channel", "customer_age", CASE WHEN isnan("rating") THEN NULL ELSE "rating" END AS "rating", "returned", "note" FROM shop_txn),
p0 AS (
  SELECT 0 AS i, 1 AS j, 'txn_id' AS f1, 'customer_id' AS f2, corr(CAST("customer_id" AS DOUBLE), CAST("txn_id" AS DOUBLE)) AS r, regr_count(CAST("customer_id" AS DOUBLE), CAST("txn_id" AS DOUBLE)) AS n, var_samp(CASE WHEN "customer_id" IS NOT NULL THEN CAST("txn_id" AS DOUBLE) END) AS va, var_samp(CASE WHEN "txn_id" IS NOT NULL THEN CAST("customer_id" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 0 AS i, 2 AS j, 'txn_id' AS f1, 'quantity' AS f2, corr(CAST("quantity" AS DOUBLE), CAST("txn_id" AS DOUBLE)) AS r, regr_count(CAST("quantity" AS DOUBLE), CAST("txn_id" AS DOUBLE)) AS n, var_samp(CASE WHEN "quantity" IS NOT NULL THEN CAST("txn_id" AS DOUBLE) END) AS va, var_samp(CASE WHEN "txn_id" IS NOT NULL THEN CAST("quantity" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 0 AS i, 3 AS j, 'txn_id' AS f1, 'unit_price' AS f2, corr(CAST("unit_price" AS DOUBLE), CAST("txn_id" AS DOUBLE)) AS r, regr_count(CAST("unit_price" AS DOUBLE), CAST("txn_id" AS DOUBLE)) AS n, var_samp(CASE WHEN "unit_price" IS NOT NULL THEN CAST("txn_id" AS DOUBLE) END) AS va, var_samp(CASE WHEN "txn_id" IS NOT NULL THEN CAST("unit_price" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 0 AS i, 4 AS j, 'txn_id' AS f1, 'discount_pct' AS f2, corr(CAST("discount_pct" AS DOUBLE), CAST("txn_id" AS DOUBLE)) AS r, regr_count(CAST("discount_pct" AS DOUBLE), CAST("txn_id" AS DOUBLE)) AS n, var_samp(CASE WHEN "discount_pct" IS NOT NULL THEN CAST("txn_id" AS DOUBLE) END) AS va, var_samp(CASE WHEN "txn_id" IS NOT NULL THEN CAST("discount_pct" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 0 AS i, 5 AS j, 'txn_id' AS f1, 'revenue' AS f2, corr(CAST("revenue" AS DOUBLE), CAST("txn_id" AS DOUBLE)) AS r, regr_count(CAST("revenue" AS DOUBLE), CAST("txn_id" AS DOUBLE)) AS n, var_samp(CASE WHEN "revenue" IS NOT NULL THEN CAST("txn_id" AS DOUBLE) END) AS va, var_samp(CASE WHEN "txn_id" IS NOT NULL THEN CAST("revenue" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 0 AS i, 6 AS j, 'txn_id' AS f1, 'cost' AS f2, corr(CAST("cost" AS DOUBLE), CAST("txn_id" AS DOUBLE)) AS r, regr_count(CAST("cost" AS DOUBLE), CAST("txn_id" AS DOUBLE)) AS n, var_samp(CASE WHEN "cost" IS NOT NULL THEN CAST("txn_id" AS DOUBLE) END) AS va, var_samp(CASE WHEN "txn_id" IS NOT NULL THEN CAST("cost" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 0 AS i, 7 AS j, 'txn_id' AS f1, 'customer_age' AS f2, corr(CAST("customer_age" AS DOUBLE), CAST("txn_id" AS DOUBLE)) AS r, regr_count(CAST("customer_age" AS DOUBLE), CAST("txn_id" AS DOUBLE)) AS n, var_samp(CASE WHEN "customer_age" IS NOT NULL THEN CAST("txn_id" AS DOUBLE) END) AS va, var_samp(CASE WHEN "txn_id" IS NOT NULL THEN CAST("customer_age" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 0 AS i, 8 AS j, 'txn_id' AS f1, 'rating' AS f2, corr(CAST("rating" AS DOUBLE), CAST("txn_id" AS DOUBLE)) AS r, regr_count(CAST("rating" AS DOUBLE), CAST("txn_id" AS DOUBLE)) AS n, var_samp(CASE WHEN "rating" IS NOT NULL THEN CAST("txn_id" AS DOUBLE) END) AS va, var_samp(CASE WHEN "txn_id" IS NOT NULL THEN CAST("rating" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 1 AS i, 2 AS j, 'customer_id' AS f1, 'quantity' AS f2, corr(CAST("quantity" AS DOUBLE), CAST("customer_id" AS DOUBLE)) AS r, regr_count(CAST("quantity" AS DOUBLE), CAST("customer_id" AS DOUBLE)) AS n, var_samp(CASE WHEN "quantity" IS NOT NULL THEN CAST("customer_id" AS DOUBLE) END) AS va, var_samp(CASE WHEN "customer_id" IS NOT NULL THEN CAST("quantity" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 1 AS i, 3 AS j, 'customer_id' AS f1, 'unit_price' AS f2, corr(CAST("unit_price" AS DOUBLE), CAST("customer_id" AS DOUBLE)) AS r, regr_count(CAST("unit_price" AS DOUBLE), CAST("customer_id" AS DOUBLE)) AS n, var_samp(CASE WHEN "unit_price" IS NOT NULL THEN CAST("customer_id" AS DOUBLE) END) AS va, var_samp(CASE WHEN "customer_id" IS NOT NULL THEN CAST("unit_price" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 1 AS i, 4 AS j, 'customer_id' AS f1, 'discount_pct' AS f2, corr(CAST("discount_pct" AS DOUBLE), CAST("customer_id" AS DOUBLE)) AS r, regr_count(CAST("discount_pct" AS DOUBLE), CAST("customer_id" AS DOUBLE)) AS n, var_samp(CASE WHEN "discount_pct" IS NOT NULL THEN CAST("customer_id" AS DOUBLE) END) AS va, var_samp(CASE WHEN "customer_id" IS NOT NULL THEN CAST("discount_pct" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 1 AS i, 5 AS j, 'customer_id' AS f1, 'revenue' AS f2, corr(CAST("revenue" AS DOUBLE), CAST("customer_id" AS DOUBLE)) AS r, regr_count(CAST("revenue" AS DOUBLE), CAST("customer_id" AS DOUBLE)) AS n, var_samp(CASE WHEN "revenue" IS NOT NULL THEN CAST("customer_id" AS DOUBLE) END) AS va, var_samp(CASE WHEN "customer_id" IS NOT NULL THEN CAST("revenue" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 1 AS i, 6 AS j, 'customer_id' AS f1, 'cost' AS f2, corr(CAST("cost" AS DOUBLE), CAST("customer_id" AS DOUBLE)) AS r, regr_count(CAST("cost" AS DOUBLE), CAST("customer_id" AS DOUBLE)) AS n, var_samp(CASE WHEN "cost" IS NOT NULL THEN CAST("customer_id" AS DOUBLE) END) AS va, var_samp(CASE WHEN "customer_id" IS NOT NULL THEN CAST("cost" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 1 AS i, 7 AS j, 'customer_id' AS f1, 'customer_age' AS f2, corr(CAST("customer_age" AS DOUBLE), CAST("customer_id" AS DOUBLE)) AS r, regr_count(CAST("customer_age" AS DOUBLE), CAST("customer_id" AS DOUBLE)) AS n, var_samp(CASE WHEN "customer_age" IS NOT NULL THEN CAST("customer_id" AS DOUBLE) END) AS va, var_samp(CASE WHEN "customer_id" IS NOT NULL THEN CAST("customer_age" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 1 AS i, 8 AS j, 'customer_id' AS f1, 'rating' AS f2, corr(CAST("rating" AS DOUBLE), CAST("customer_id" AS DOUBLE)) AS r, regr_count(CAST("rating" AS DOUBLE), CAST("customer_id" AS DOUBLE)) AS n, var_samp(CASE WHEN "rating" IS NOT NULL THEN CAST("customer_id" AS DOUBLE) END) AS va, var_samp(CASE WHEN "customer_id" IS NOT NULL THEN CAST("rating" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 2 AS i, 3 AS j, 'quantity' AS f1, 'unit_price' AS f2, corr(CAST("unit_price" AS DOUBLE), CAST("quantity" AS DOUBLE)) AS r, regr_count(CAST("unit_price" AS DOUBLE), CAST("quantity" AS DOUBLE)) AS n, var_samp(CASE WHEN "unit_price" IS NOT NULL THEN CAST("quantity" AS DOUBLE) END) AS va, var_samp(CASE WHEN "quantity" IS NOT NULL THEN CAST("unit_price" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 2 AS i, 4 AS j, 'quantity' AS f1, 'discount_pct' AS f2, corr(CAST("discount_pct" AS DOUBLE), CAST("quantity" AS DOUBLE)) AS r, regr_count(CAST("discount_pct" AS DOUBLE), CAST("quantity" AS DOUBLE)) AS n, var_samp(CASE WHEN "discount_pct" IS NOT NULL THEN CAST("quantity" AS DOUBLE) END) AS va, var_samp(CASE WHEN "quantity" IS NOT NULL THEN CAST("discount_pct" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 2 AS i, 5 AS j, 'quantity' AS f1, 'revenue' AS f2, corr(CAST("revenue" AS DOUBLE), CAST("quantity" AS DOUBLE)) AS r, regr_count(CAST("revenue" AS DOUBLE), CAST("quantity" AS DOUBLE)) AS n, var_samp(CASE WHEN "revenue" IS NOT NULL THEN CAST("quantity" AS DOUBLE) END) AS va, var_samp(CASE WHEN "quantity" IS NOT NULL THEN CAST("revenue" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 2 AS i, 6 AS j, 'quantity' AS f1, 'cost' AS f2, corr(CAST("cost" AS DOUBLE), CAST("quantity" AS DOUBLE)) AS r, regr_count(CAST("cost" AS DOUBLE), CAST("quantity" AS DOUBLE)) AS n, var_samp(CASE WHEN "cost" IS NOT NULL THEN CAST("quantity" AS DOUBLE) END) AS va, var_samp(CASE WHEN "quantity" IS NOT NULL THEN CAST("cost" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 2 AS i, 7 AS j, 'quantity' AS f1, 'customer_age' AS f2, corr(CAST("customer_age" AS DOUBLE), CAST("quantity" AS DOUBLE)) AS r, regr_count(CAST("customer_age" AS DOUBLE), CAST("quantity" AS DOUBLE)) AS n, var_samp(CASE WHEN "customer_age" IS NOT NULL THEN CAST("quantity" AS DOUBLE) END) AS va, var_samp(CASE WHEN "quantity" IS NOT NULL THEN CAST("customer_age" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 2 AS i, 8 AS j, 'quantity' AS f1, 'rating' AS f2, corr(CAST("rating" AS DOUBLE), CAST("quantity" AS DOUBLE)) AS r, regr_count(CAST("rating" AS DOUBLE), CAST("quantity" AS DOUBLE)) AS n, var_samp(CASE WHEN "rating" IS NOT NULL THEN CAST("quantity" AS DOUBLE) END) AS va, var_samp(CASE WHEN "quantity" IS NOT NULL THEN CAST("rating" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 3 AS i, 4 AS j, 'unit_price' AS f1, 'discount_pct' AS f2, corr(CAST("discount_pct" AS DOUBLE), CAST("unit_price" AS DOUBLE)) AS r, regr_count(CAST("discount_pct" AS DOUBLE), CAST("unit_price" AS DOUBLE)) AS n, var_samp(CASE WHEN "discount_pct" IS NOT NULL THEN CAST("unit_price" AS DOUBLE) END) AS va, var_samp(CASE WHEN "unit_price" IS NOT NULL THEN CAST("discount_pct" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 3 AS i, 5 AS j, 'unit_price' AS f1, 'revenue' AS f2, corr(CAST("revenue" AS DOUBLE), CAST("unit_price" AS DOUBLE)) AS r, regr_count(CAST("revenue" AS DOUBLE), CAST("unit_price" AS DOUBLE)) AS n, var_samp(CASE WHEN "revenue" IS NOT NULL THEN CAST("unit_price" AS DOUBLE) END) AS va, var_samp(CASE WHEN "unit_price" IS NOT NULL THEN CAST("revenue" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 3 AS i, 6 AS j, 'unit_price' AS f1, 'cost' AS f2, corr(CAST("cost" AS DOUBLE), CAST("unit_price" AS DOUBLE)) AS r, regr_count(CAST("cost" AS DOUBLE), CAST("unit_price" AS DOUBLE)) AS n, var_samp(CASE WHEN "cost" IS NOT NULL THEN CAST("unit_price" AS DOUBLE) END) AS va, var_samp(CASE WHEN "unit_price" IS NOT NULL THEN CAST("cost" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 3 AS i, 7 AS j, 'unit_price' AS f1, 'customer_age' AS f2, corr(CAST("customer_age" AS DOUBLE), CAST("unit_price" AS DOUBLE)) AS r, regr_count(CAST("customer_age" AS DOUBLE), CAST("unit_price" AS DOUBLE)) AS n, var_samp(CASE WHEN "customer_age" IS NOT NULL THEN CAST("unit_price" AS DOUBLE) END) AS va, var_samp(CASE WHEN "unit_price" IS NOT NULL THEN CAST("customer_age" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 3 AS i, 8 AS j, 'unit_price' AS f1, 'rating' AS f2, corr(CAST("rating" AS DOUBLE), CAST("unit_price" AS DOUBLE)) AS r, regr_count(CAST("rating" AS DOUBLE), CAST("unit_price" AS DOUBLE)) AS n, var_samp(CASE WHEN "rating" IS NOT NULL THEN CAST("unit_price" AS DOUBLE) END) AS va, var_samp(CASE WHEN "unit_price" IS NOT NULL THEN CAST("rating" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 4 AS i, 5 AS j, 'discount_pct' AS f1, 'revenue' AS f2, corr(CAST("revenue" AS DOUBLE), CAST("discount_pct" AS DOUBLE)) AS r, regr_count(CAST("revenue" AS DOUBLE), CAST("discount_pct" AS DOUBLE)) AS n, var_samp(CASE WHEN "revenue" IS NOT NULL THEN CAST("discount_pct" AS DOUBLE) END) AS va, var_samp(CASE WHEN "discount_pct" IS NOT NULL THEN CAST("revenue" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 4 AS i, 6 AS j, 'discount_pct' AS f1, 'cost' AS f2, corr(CAST("cost" AS DOUBLE), CAST("discount_pct" AS DOUBLE)) AS r, regr_count(CAST("cost" AS DOUBLE), CAST("discount_pct" AS DOUBLE)) AS n, var_samp(CASE WHEN "cost" IS NOT NULL THEN CAST("discount_pct" AS DOUBLE) END) AS va, var_samp(CASE WHEN "discount_pct" IS NOT NULL THEN CAST("cost" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 4 AS i, 7 AS j, 'discount_pct' AS f1, 'customer_age' AS f2, corr(CAST("customer_age" AS DOUBLE), CAST("discount_pct" AS DOUBLE)) AS r, regr_count(CAST("customer_age" AS DOUBLE), CAST("discount_pct" AS DOUBLE)) AS n, var_samp(CASE WHEN "customer_age" IS NOT NULL THEN CAST("discount_pct" AS DOUBLE) END) AS va, var_samp(CASE WHEN "discount_pct" IS NOT NULL THEN CAST("customer_age" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 4 AS i, 8 AS j, 'discount_pct' AS f1, 'rating' AS f2, corr(CAST("rating" AS DOUBLE), CAST("discount_pct" AS DOUBLE)) AS r, regr_count(CAST("rating" AS DOUBLE), CAST("discount_pct" AS DOUBLE)) AS n, var_samp(CASE WHEN "rating" IS NOT NULL THEN CAST("discount_pct" AS DOUBLE) END) AS va, var_samp(CASE WHEN "discount_pct" IS NOT NULL THEN CAST("rating" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 5 AS i, 6 AS j, 'revenue' AS f1, 'cost' AS f2, corr(CAST("cost" AS DOUBLE), CAST("revenue" AS DOUBLE)) AS r, regr_count(CAST("cost" AS DOUBLE), CAST("revenue" AS DOUBLE)) AS n, var_samp(CASE WHEN "cost" IS NOT NULL THEN CAST("revenue" AS DOUBLE) END) AS va, var_samp(CASE WHEN "revenue" IS NOT NULL THEN CAST("cost" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 5 AS i, 7 AS j, 'revenue' AS f1, 'customer_age' AS f2, corr(CAST("customer_age" AS DOUBLE), CAST("revenue" AS DOUBLE)) AS r, regr_count(CAST("customer_age" AS DOUBLE), CAST("revenue" AS DOUBLE)) AS n, var_samp(CASE WHEN "customer_age" IS NOT NULL THEN CAST("revenue" AS DOUBLE) END) AS va, var_samp(CASE WHEN "revenue" IS NOT NULL THEN CAST("customer_age" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 5 AS i, 8 AS j, 'revenue' AS f1, 'rating' AS f2, corr(CAST("rating" AS DOUBLE), CAST("revenue" AS DOUBLE)) AS r, regr_count(CAST("rating" AS DOUBLE), CAST("revenue" AS DOUBLE)) AS n, var_samp(CASE WHEN "rating" IS NOT NULL THEN CAST("revenue" AS DOUBLE) END) AS va, var_samp(CASE WHEN "revenue" IS NOT NULL THEN CAST("rating" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 6 AS i, 7 AS j, 'cost' AS f1, 'customer_age' AS f2, corr(CAST("customer_age" AS DOUBLE), CAST("cost" AS DOUBLE)) AS r, regr_count(CAST("customer_age" AS DOUBLE), CAST("cost" AS DOUBLE)) AS n, var_samp(CASE WHEN "customer_age" IS NOT NULL THEN CAST("cost" AS DOUBLE) END) AS va, var_samp(CASE WHEN "cost" IS NOT NULL THEN CAST("customer_age" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 6 AS i, 8 AS j, 'cost' AS f1, 'rating' AS f2, corr(CAST("rating" AS DOUBLE), CAST("cost" AS DOUBLE)) AS r, regr_count(CAST("rating" AS DOUBLE), CAST("cost" AS DOUBLE)) AS n, var_samp(CASE WHEN "rating" IS NOT NULL THEN CAST("cost" AS DOUBLE) END) AS va, var_samp(CASE WHEN "cost" IS NOT NULL THEN CAST("rating" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 7 AS i, 8 AS j, 'customer_age' AS f1, 'rating' AS f2, corr(CAST("rating" AS DOUBLE), CAST("customer_age" AS DOUBLE)) AS r, regr_count(CAST("rating" AS DOUBLE), CAST("customer_age" AS DOUBLE)) AS n, var_samp(CASE WHEN "rating" IS NOT NULL THEN CAST("customer_age" AS DOUBLE) END) AS va, var_samp(CASE WHEN "customer_age" IS NOT NULL THEN CAST("rating" AS DOUBLE) END) AS vb FROM t
),
p AS (SELECT i, j, f1, f2, CASE WHEN n < 2 OR va = 0 OR vb = 0 OR va IS NULL OR vb IS NULL OR isnan(r) THEN NULL ELSE r END AS r FROM p0)
SELECT f1 AS feature_1, f2 AS feature_2, r AS correlation, abs(r) AS abs_correlation FROM p WHERE r IS NOT NULL
