-- Mean, median and mode fill values of each numeric transaction column after dedupe.
WITH d AS (SELECT DISTINCT * FROM (SELECT "txn_id", "txn_date", "loaded_at", "store_code", "region", "category", "product", "customer_id", "quantity", CASE WHEN isnan("unit_price") THEN NULL ELSE "unit_price" END AS "unit_price", CASE WHEN isnan("discount_pct") THEN NULL ELSE "discount_pct" END AS "discount_pct", CASE WHEN isnan("revenue") THEN NULL ELSE "revenue" END AS "revenue", CASE WHEN isnan("cost") THEN NULL ELSE "cost" END AS "cost", "payment", "channel", "customer_age", CASE WHEN isnan("rating") THEN NULL ELSE "rating" END AS "rating", "returned", "note" FROM shop_txn)),
nm AS (SELECT * FROM (VALUES (0, 'txn_id'), (1, 'customer_id'), (2, 'quantity'), (3, 'unit_price'), (4, 'discount_pct'), (5, 'revenue'), (6, 'cost'), (7, 'customer_age'), (8, 'rating')) AS nm(i, "column")),
x AS (
  SELECT 0 AS i, CAST(count(*) - count("txn_id") AS BIGINT) AS missing_count, avg("txn_id") AS mean_fill, quantile_cont("txn_id", 0.5) AS median_fill, CAST((SELECT "txn_id" FROM d WHERE "txn_id" IS NOT NULL GROUP BY "txn_id" ORDER BY count(*) DESC, "txn_id" ASC LIMIT 1) AS DOUBLE) AS mode_fill FROM d
  UNION ALL SELECT 1 AS i, CAST(count(*) - count("customer_id") AS BIGINT) AS missing_count, avg("customer_id") AS mean_fill, quantile_cont("customer_id", 0.5) AS median_fill, CAST((SELECT "customer_id" FROM d WHERE "customer_id" IS NOT NULL GROUP BY "customer_id" ORDER BY count(*) DESC, "customer_id" ASC LIMIT 1) AS DOUBLE) AS mode_fill FROM d
  UNION ALL SELECT 2 AS i, CAST(count(*) - count("quantity") AS BIGINT) AS missing_count, avg("quantity") AS mean_fill, quantile_cont("quantity", 0.5) AS median_fill, CAST((SELECT "quantity" FROM d WHERE "quantity" IS NOT NULL GROUP BY "quantity" ORDER BY count(*) DESC, "quantity" ASC LIMIT 1) AS DOUBLE) AS mode_fill FROM d
  UNION ALL SELECT 3 AS i, CAST(count(*) - count("unit_price") AS BIGINT) AS missing_count, avg("unit_price") AS mean_fill, quantile_cont("unit_price", 0.5) AS median_fill, CAST((SELECT "unit_price" FROM d WHERE "unit_price" IS NOT NULL GROUP BY "unit_price" ORDER BY count(*) DESC, "unit_price" ASC LIMIT 1) AS DOUBLE) AS mode_fill FROM d
  UNION ALL SELECT 4 AS i, CAST(count(*) - count("discount_pct") AS BIGINT) AS missing_count, avg("discount_pct") AS mean_fill, quantile_cont("discount_pct", 0.5) AS median_fill, CAST((SELECT "discount_pct" FROM d WHERE "discount_pct" IS NOT NULL GROUP BY "discount_pct" ORDER BY count(*) DESC, "discount_pct" ASC LIMIT 1) AS DOUBLE) AS mode_fill FROM d
  UNION ALL SELECT 5 AS i, CAST(count(*) - count("revenue") AS BIGINT) AS missing_count, avg("revenue") AS mean_fill, quantile_cont("revenue", 0.5) AS median_fill, CAST((SELECT "revenue" FROM d WHERE "revenue" IS NOT NULL GROUP BY "revenue" ORDER BY count(*) DESC, "revenue" ASC LIMIT 1) AS DOUBLE) AS mode_fill FROM d
  UNION ALL SELECT 6 AS i, CAST(count(*) - count("cost") AS BIGINT) AS missing_count, avg("cost") AS mean_fill, quantile_cont("cost", 0.5) AS median_fill, CAST((SELECT "cost" FROM d WHERE "cost" IS NOT NULL GROUP BY "cost" ORDER BY count(*) DESC, "cost" ASC LIMIT 1) AS DOUBLE) AS mode_fill FROM d
  UNION ALL SELECT 7 AS i, CAST(count(*) - count("customer_age") AS BIGINT) AS missing_count, avg("customer_age") AS mean_fill, quantile_cont("customer_age", 0.5) AS median_fill, CAST((SELECT "customer_age" FROM d WHERE "customer_age" IS NOT NULL GROUP BY "customer_age" ORDER BY count(*) DESC, "customer_age" ASC LIMIT 1) AS DOUBLE) AS mode_fill FROM d
  UNION ALL SELECT 8 AS i, CAST(count(*) - count("rating") AS BIGINT) AS missing_count, avg("rating") AS mean_fill, quantile_cont("rating", 0.5) AS median_fill, CAST((SELECT "rating" FROM d WHERE "rating" IS NOT NULL GROUP BY "rating" ORDER BY count(*) DESC, "rating" ASC LIMIT 1) AS DOUBLE) AS mode_fill FROM d
)
SELECT nm."column", missing_count, mean_fill, median_fill, mode_fill FROM nm JOIN x USING (i)
