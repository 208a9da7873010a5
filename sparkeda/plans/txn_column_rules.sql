-- How far each text column of the distinct transactions determines each other one.
WITH t AS (SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT * REPLACE (
    CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price,
    CASE WHEN isnan(discount_pct) THEN NULL ELSE discount_pct END AS discount_pct,
    CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS revenue,
    CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost,
    CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating) FROM shop_txn)),
cells AS (UNPIVOT (SELECT id, txn_date, store_code, region, category, product, payment, channel, note FROM t)
          ON txn_date, store_code, region, category, product, payment, channel, note INTO NAME name VALUE v),
names AS (SELECT unnest(['txn_date', 'store_code', 'region', 'category', 'product', 'payment', 'channel', 'note']) AS name),
counts AS (SELECT a.name AS det, b.name AS dep, a.v AS x, b.v AS y, count(*) AS n
           FROM cells a JOIN cells b ON a.id = b.id AND a.name <> b.name GROUP BY ALL),
kept AS (SELECT *, sum(n) OVER (PARTITION BY det, dep, x) AS own FROM counts QUALIFY own > 1),
by_x AS (SELECT det, dep, sum(n) AS n_rows, count(*) AS n_values, sum(n - top) AS exceptions
         FROM (SELECT det, dep, x, sum(n) AS n, max(n) AS top FROM kept GROUP BY ALL) GROUP BY ALL),
by_y AS (SELECT det, dep, max(n) AS most FROM (SELECT det, dep, y, sum(n) AS n FROM kept GROUP BY ALL) GROUP BY ALL)
SELECT a.name AS determinant, b.name AS dependent, CAST(coalesce(n_rows, 0) AS BIGINT) AS n_rows,
       CAST(coalesce(n_values, 0) AS BIGINT) AS n_values, CAST(coalesce(exceptions, 0) AS BIGINT) AS exceptions,
       CAST(1 - exceptions / n_rows AS DOUBLE) AS strength, CAST(most / n_rows AS DOUBLE) AS baseline
FROM names a JOIN names b ON a.name <> b.name
LEFT JOIN by_x ON by_x.det = a.name AND by_x.dep = b.name LEFT JOIN by_y ON by_y.det = a.name AND by_y.dep = b.name
