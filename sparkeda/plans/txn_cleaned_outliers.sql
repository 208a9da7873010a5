-- Dedupe, median fill, then IQR outlier counts per numeric transaction column.
WITH d AS (SELECT DISTINCT * FROM (SELECT "txn_id", "txn_date", "loaded_at", "store_code", "region", "category", "product", "customer_id", "quantity", CASE WHEN isnan("unit_price") THEN NULL ELSE "unit_price" END AS "unit_price", CASE WHEN isnan("discount_pct") THEN NULL ELSE "discount_pct" END AS "discount_pct", CASE WHEN isnan("revenue") THEN NULL ELSE "revenue" END AS "revenue", CASE WHEN isnan("cost") THEN NULL ELSE "cost" END AS "cost", "payment", "channel", "customer_age", CASE WHEN isnan("rating") THEN NULL ELSE "rating" END AS "rating", "returned", "note" FROM shop_txn)),
t AS (SELECT coalesce(CAST("txn_id" AS DOUBLE), (SELECT quantile_cont("txn_id", 0.5) FROM d)) AS "txn_id", "txn_date", "loaded_at", "store_code", "region", "category", "product", coalesce(CAST("customer_id" AS DOUBLE), (SELECT quantile_cont("customer_id", 0.5) FROM d)) AS "customer_id", coalesce(CAST("quantity" AS DOUBLE), (SELECT quantile_cont("quantity", 0.5) FROM d)) AS "quantity", coalesce(CAST("unit_price" AS DOUBLE), (SELECT quantile_cont("unit_price", 0.5) FROM d)) AS "unit_price", coalesce(CAST("discount_pct" AS DOUBLE), (SELECT quantile_cont("discount_pct", 0.5) FROM d)) AS "discount_pct", coalesce(CAST("revenue" AS DOUBLE), (SELECT quantile_cont("revenue", 0.5) FROM d)) AS "revenue", coalesce(CAST("cost" AS DOUBLE), (SELECT quantile_cont("cost", 0.5) FROM d)) AS "cost", "payment", "channel", coalesce(CAST("customer_age" AS DOUBLE), (SELECT quantile_cont("customer_age", 0.5) FROM d)) AS "customer_age", coalesce(CAST("rating" AS DOUBLE), (SELECT quantile_cont("rating", 0.5) FROM d)) AS "rating", "returned", "note" FROM d),
l AS (
  SELECT 0 AS i, CAST("txn_id" AS DOUBLE) AS v FROM t WHERE "txn_id" IS NOT NULL
  UNION ALL SELECT 1 AS i, CAST("customer_id" AS DOUBLE) AS v FROM t WHERE "customer_id" IS NOT NULL
  UNION ALL SELECT 2 AS i, CAST("quantity" AS DOUBLE) AS v FROM t WHERE "quantity" IS NOT NULL
  UNION ALL SELECT 3 AS i, CAST("unit_price" AS DOUBLE) AS v FROM t WHERE "unit_price" IS NOT NULL
  UNION ALL SELECT 4 AS i, CAST("discount_pct" AS DOUBLE) AS v FROM t WHERE "discount_pct" IS NOT NULL
  UNION ALL SELECT 5 AS i, CAST("revenue" AS DOUBLE) AS v FROM t WHERE "revenue" IS NOT NULL
  UNION ALL SELECT 6 AS i, CAST("cost" AS DOUBLE) AS v FROM t WHERE "cost" IS NOT NULL
  UNION ALL SELECT 7 AS i, CAST("customer_age" AS DOUBLE) AS v FROM t WHERE "customer_age" IS NOT NULL
  UNION ALL SELECT 8 AS i, CAST("rating" AS DOUBLE) AS v FROM t WHERE "rating" IS NOT NULL
),
nm AS (SELECT * FROM (VALUES (0, 'txn_id'), (1, 'customer_id'), (2, 'quantity'), (3, 'unit_price'), (4, 'discount_pct'), (5, 'revenue'), (6, 'cost'), (7, 'customer_age'), (8, 'rating')) AS nm(i, "column")),
f AS (SELECT i, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM l GROUP BY i),
b AS (SELECT i, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM f),
c AS (SELECT l.i, count(*) FILTER (WHERE l.v < b.lower OR l.v > b.upper) AS n FROM l JOIN b USING (i) GROUP BY l.i),
total AS (SELECT count(*) AS rows FROM t)
SELECT nm."column", CAST(coalesce(c.n, 0) AS BIGINT) AS outlier_count,
       round_even((CAST(coalesce(c.n, 0) AS DOUBLE) / total.rows * 100) * 100, 0) / 100 AS outlier_pct, b.lower, b.upper
FROM nm CROSS JOIN total LEFT JOIN b USING (i) LEFT JOIN c USING (i)
