-- Box-plot statistics of every numeric transaction column.
WITH t AS (SELECT "txn_id", "txn_date", "loaded_at", "store_code", "region", "category", "product", "customer_id", "quantity", CASE WHEN isnan("unit_price") THEN NULL ELSE "unit_price" END AS "unit_price", CASE WHEN isnan("discount_pct") THEN NULL ELSE "discount_pct" END AS "discount_pct", CASE WHEN isnan("revenue") THEN NULL ELSE "revenue" END AS "revenue", CASE WHEN isnan("cost") THEN NULL ELSE "cost" END AS "cost", "payment", "channel", "customer_age", CASE WHEN isnan("rating") THEN NULL ELSE "rating" END AS "rating", "returned", "note" FROM shop_txn),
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
f AS (SELECT i, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS med, quantile_cont(v, 0.75) AS q3 FROM l GROUP BY i),
b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM f),
w AS (SELECT l.i, min(v) FILTER (WHERE v >= b.lo) AS wl, max(v) FILTER (WHERE v <= b.hi) AS wh,
             count(*) FILTER (WHERE v < b.lo OR v > b.hi) AS o FROM l JOIN b USING (i) GROUP BY l.i)
SELECT nm."column", w.wl AS whisker_low, b.q1, b.med AS median, b.q3, w.wh AS whisker_high, CAST(coalesce(w.o, 0) AS BIGINT) AS n_outliers
FROM nm LEFT JOIN b USING (i) LEFT JOIN w USING (i)
