-- The ten most frequent product categories and their share of those ten.
WITH c AS (SELECT category AS v, count(*) AS n FROM shop_txn WHERE category IS NOT NULL GROUP BY category),
r AS (SELECT v, n, row_number() OVER (ORDER BY n DESC, v COLLATE "binary" ASC) AS rk FROM c)
SELECT CAST(rk AS INTEGER) AS "rank", v AS "value", CAST(n AS BIGINT) AS "count", n * 100.0 / sum(n) OVER () AS share_pct FROM r WHERE rk <= 10
