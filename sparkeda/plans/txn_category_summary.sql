-- Distinct count and most common value of each categorical transaction column.
WITH l AS (
  SELECT 0 AS i, "txn_date" AS v FROM shop_txn WHERE "txn_date" IS NOT NULL
  UNION ALL SELECT 1 AS i, "store_code" AS v FROM shop_txn WHERE "store_code" IS NOT NULL
  UNION ALL SELECT 2 AS i, "region" AS v FROM shop_txn WHERE "region" IS NOT NULL
  UNION ALL SELECT 3 AS i, "category" AS v FROM shop_txn WHERE "category" IS NOT NULL
  UNION ALL SELECT 4 AS i, "product" AS v FROM shop_txn WHERE "product" IS NOT NULL
  UNION ALL SELECT 5 AS i, "payment" AS v FROM shop_txn WHERE "payment" IS NOT NULL
  UNION ALL SELECT 6 AS i, "channel" AS v FROM shop_txn WHERE "channel" IS NOT NULL
  UNION ALL SELECT 7 AS i, "note" AS v FROM shop_txn WHERE "note" IS NOT NULL
),
nm AS (SELECT * FROM (VALUES (0, 'txn_date'), (1, 'store_code'), (2, 'region'), (3, 'category'), (4, 'product'), (5, 'payment'), (6, 'channel'), (7, 'note')) AS nm(i, "column")),
c AS (SELECT i, v, count(*) AS n FROM l GROUP BY i, v),
r AS (SELECT i, v, n, row_number() OVER (PARTITION BY i ORDER BY n DESC, v COLLATE "binary" ASC) AS rk, count(*) OVER (PARTITION BY i) AS u FROM c)
SELECT nm."column", CAST(coalesce(r.u, 0) AS BIGINT) AS n_unique, r.v AS top_value, CAST(r.n AS BIGINT) AS top_count
FROM nm LEFT JOIN (SELECT * FROM r WHERE rk = 1) r USING (i)
