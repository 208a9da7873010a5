-- Density curves of numeric transaction columns scaled to their histograms.
WITH t AS (SELECT "txn_id", "txn_date", "loaded_at", "store_code", "region", "category", "product", "customer_id", "quantity", CASE WHEN isnan("unit_price") THEN NULL ELSE "unit_price" END AS "unit_price", CASE WHEN isnan("discount_pct") THEN NULL ELSE "discount_pct" END AS "discount_pct", CASE WHEN isnan("revenue") THEN NULL ELSE "revenue" END AS "revenue", CASE WHEN isnan("cost") THEN NULL ELSE "cost" END AS "cost", "payment", "channel", "customer_age", CASE WHEN isnan("rating") THEN NULL ELSE "rating" END AS "rating", "returned", "note" FROM shop_txn),
l AS (
  SELECT 0 AS i, CAST("txn_id" AS DOUBLE) AS v FROM t WHERE "txn_id" IS NOT NULL AND isfinite(CAST("txn_id" AS DOUBLE))
  UNION ALL SELECT 1 AS i, CAST("customer_id" AS DOUBLE) AS v FROM t WHERE "customer_id" IS NOT NULL AND isfinite(CAST("customer_id" AS DOUBLE))
  UNION ALL SELECT 2 AS i, CAST("quantity" AS DOUBLE) AS v FROM t WHERE "quantity" IS NOT NULL AND isfinite(CAST("quantity" AS DOUBLE))
  UNION ALL SELECT 3 AS i, CAST("unit_price" AS DOUBLE) AS v FROM t WHERE "unit_price" IS NOT NULL AND isfinite(CAST("unit_price" AS DOUBLE))
  UNION ALL SELECT 4 AS i, CAST("discount_pct" AS DOUBLE) AS v FROM t WHERE "discount_pct" IS NOT NULL AND isfinite(CAST("discount_pct" AS DOUBLE))
  UNION ALL SELECT 5 AS i, CAST("revenue" AS DOUBLE) AS v FROM t WHERE "revenue" IS NOT NULL AND isfinite(CAST("revenue" AS DOUBLE))
  UNION ALL SELECT 6 AS i, CAST("cost" AS DOUBLE) AS v FROM t WHERE "cost" IS NOT NULL AND isfinite(CAST("cost" AS DOUBLE))
  UNION ALL SELECT 7 AS i, CAST("customer_age" AS DOUBLE) AS v FROM t WHERE "customer_age" IS NOT NULL AND isfinite(CAST("customer_age" AS DOUBLE))
  UNION ALL SELECT 8 AS i, CAST("rating" AS DOUBLE) AS v FROM t WHERE "rating" IS NOT NULL AND isfinite(CAST("rating" AS DOUBLE))
),
nm AS (SELECT * FROM (VALUES (0, 'txn_id'), (1, 'customer_id'), (2, 'quantity'), (3, 'unit_price'), (4, 'discount_pct'), (5, 'revenue'), (6, 'cost'), (7, 'customer_age'), (8, 'rating')) AS nm(i, "column")),
s AS (SELECT i, count(*) AS n, min(v) AS mn, max(v) AS mx, stddev_samp(v) * pow(count(*), -0.2) AS h FROM l GROUP BY i HAVING count(*) >= 2),
g AS (SELECT s.i, s.n, s.h, k.generate_series AS k, s.mn + k.generate_series * ((s.mx - s.mn) / 199) AS x FROM s, generate_series(0, 199) AS k WHERE s.h > 0),
d AS (SELECT g.i, g.k, sum(exp(-0.5 * ((g.x - l.v) / g.h) * ((g.x - l.v) / g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density FROM g JOIN l USING (i) GROUP BY g.i, g.k, g.n, g.h),
it AS (SELECT * FROM (VALUES (0, true), (1, true), (2, true), (3, false), (4, false), (5, false), (6, false), (7, true), (8, false)) AS x(i, integral)),
h0 AS (SELECT i, count(*) AS n, min(v) AS mn, max(v) AS mx, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM l GROUP BY i),
h1 AS (SELECT h0.*, it.integral, least(greatest(2 * (q3 - q1) * pow(n, -1.0 / 3), (mx - mn) / (2 * sqrt(n))), (mx - mn) / (log2(n) + 1)) AS w0 FROM h0 JOIN it USING (i)),
h AS (SELECT i, (mx - mn) / CASE WHEN mx - mn = 0 THEN 1 ELSE CAST(ceil((mx - mn) / CASE WHEN integral AND w0 < 1 THEN 1.0 ELSE w0 END) AS INTEGER) END AS bw FROM h1)
SELECT nm."column", CAST(g.k AS INTEGER) AS point, g.x, d.density, d.density * s.n * h.bw AS scaled FROM g JOIN d USING (i, k) JOIN nm USING (i) JOIN s USING (i) JOIN h USING (i)
