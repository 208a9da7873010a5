-- Headline counts of the transactions raw and after dedupe plus a mode fill.
SELECT 'raw' AS stage, * FROM (WITH t AS (SELECT "txn_id", "txn_date", "loaded_at", "store_code", "region", "category", "product", "customer_id", "quantity", CASE WHEN isnan("unit_price") THEN NULL ELSE "unit_price" END AS "unit_price", CASE WHEN isnan("discount_pct") THEN NULL ELSE "discount_pct" END AS "discount_pct", CASE WHEN isnan("revenue") THEN NULL ELSE "revenue" END AS "revenue", CASE WHEN isnan("cost") THEN NULL ELSE "cost" END AS "cost", "payment", "channel", "customer_age", CASE WHEN isnan("rating") THEN NULL ELSE "rating" END AS "rating", "returned", "note" FROM shop_txn)
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(19 AS INTEGER) AS n_columns,
       CAST(coalesce(sum(CAST("txn_id" IS NULL AS BIGINT) + CAST("txn_date" IS NULL AS BIGINT) + CAST("loaded_at" IS NULL AS BIGINT) + CAST("store_code" IS NULL AS BIGINT) + CAST("region" IS NULL AS BIGINT) + CAST("category" IS NULL AS BIGINT) + CAST("product" IS NULL AS BIGINT) + CAST("customer_id" IS NULL AS BIGINT) + CAST("quantity" IS NULL AS BIGINT) + CAST("unit_price" IS NULL AS BIGINT) + CAST("discount_pct" IS NULL AS BIGINT) + CAST("revenue" IS NULL AS BIGINT) + CAST("cost" IS NULL AS BIGINT) + CAST("payment" IS NULL AS BIGINT) + CAST("channel" IS NULL AS BIGINT) + CAST("customer_age" IS NULL AS BIGINT) + CAST("rating" IS NULL AS BIGINT) + CAST("returned" IS NULL AS BIGINT) + CAST("note" IS NULL AS BIGINT)), 0) AS BIGINT) AS missing_cells,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT "txn_id", "txn_date", "loaded_at", "store_code", "region", "category", "product", "customer_id", "quantity", "unit_price", "discount_pct", "revenue", "cost", "payment", "channel", "customer_age", "rating", "returned", "note" FROM t)) AS BIGINT) AS duplicate_rows
FROM t)
UNION ALL
SELECT 'cleaned', * FROM (WITH t AS (WITH d AS (SELECT DISTINCT * FROM (SELECT "txn_id", "txn_date", "loaded_at", "store_code", "region", "category", "product", "customer_id", "quantity", CASE WHEN isnan("unit_price") THEN NULL ELSE "unit_price" END AS "unit_price", CASE WHEN isnan("discount_pct") THEN NULL ELSE "discount_pct" END AS "discount_pct", CASE WHEN isnan("revenue") THEN NULL ELSE "revenue" END AS "revenue", CASE WHEN isnan("cost") THEN NULL ELSE "cost" END AS "cost", "payment", "channel", "customer_age", CASE WHEN isnan("rating") THEN NULL ELSE "rating" END AS "rating", "returned", "note" FROM shop_txn)) SELECT coalesce("txn_id", (SELECT "txn_id" FROM d WHERE "txn_id" IS NOT NULL GROUP BY "txn_id" ORDER BY count(*) DESC, "txn_id" ASC LIMIT 1)) AS "txn_id", "txn_date", "loaded_at", "store_code", "region", "category", "product", coalesce("customer_id", (SELECT "customer_id" FROM d WHERE "customer_id" IS NOT NULL GROUP BY "customer_id" ORDER BY count(*) DESC, "customer_id" ASC LIMIT 1)) AS "customer_id", coalesce("quantity", (SELECT "quantity" FROM d WHERE "quantity" IS NOT NULL GROUP BY "quantity" ORDER BY count(*) DESC, "quantity" ASC LIMIT 1)) AS "quantity", coalesce("unit_price", (SELECT "unit_price" FROM d WHERE "unit_price" IS NOT NULL GROUP BY "unit_price" ORDER BY count(*) DESC, "unit_price" ASC LIMIT 1)) AS "unit_price", coalesce("discount_pct", (SELECT "discount_pct" FROM d WHERE "discount_pct" IS NOT NULL GROUP BY "discount_pct" ORDER BY count(*) DESC, "discount_pct" ASC LIMIT 1)) AS "discount_pct", coalesce("revenue", (SELECT "revenue" FROM d WHERE "revenue" IS NOT NULL GROUP BY "revenue" ORDER BY count(*) DESC, "revenue" ASC LIMIT 1)) AS "revenue", coalesce("cost", (SELECT "cost" FROM d WHERE "cost" IS NOT NULL GROUP BY "cost" ORDER BY count(*) DESC, "cost" ASC LIMIT 1)) AS "cost", "payment", "channel", coalesce("customer_age", (SELECT "customer_age" FROM d WHERE "customer_age" IS NOT NULL GROUP BY "customer_age" ORDER BY count(*) DESC, "customer_age" ASC LIMIT 1)) AS "customer_age", coalesce("rating", (SELECT "rating" FROM d WHERE "rating" IS NOT NULL GROUP BY "rating" ORDER BY count(*) DESC, "rating" ASC LIMIT 1)) AS "rating", "returned", "note" FROM d)
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(19 AS INTEGER) AS n_columns,
       CAST(coalesce(sum(CAST("txn_id" IS NULL AS BIGINT) + CAST("txn_date" IS NULL AS BIGINT) + CAST("loaded_at" IS NULL AS BIGINT) + CAST("store_code" IS NULL AS BIGINT) + CAST("region" IS NULL AS BIGINT) + CAST("category" IS NULL AS BIGINT) + CAST("product" IS NULL AS BIGINT) + CAST("customer_id" IS NULL AS BIGINT) + CAST("quantity" IS NULL AS BIGINT) + CAST("unit_price" IS NULL AS BIGINT) + CAST("discount_pct" IS NULL AS BIGINT) + CAST("revenue" IS NULL AS BIGINT) + CAST("cost" IS NULL AS BIGINT) + CAST("payment" IS NULL AS BIGINT) + CAST("channel" IS NULL AS BIGINT) + CAST("customer_age" IS NULL AS BIGINT) + CAST("rating" IS NULL AS BIGINT) + CAST("returned" IS NULL AS BIGINT) + CAST("note" IS NULL AS BIGINT)), 0) AS BIGINT) AS missing_cells,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT "txn_id", "txn_date", "loaded_at", "store_code", "region", "category", "product", "customer_id", "quantity", "unit_price", "discount_pct", "revenue", "cost", "payment", "channel", "customer_age", "rating", "returned", "note" FROM t)) AS BIGINT) AS duplicate_rows
FROM t)
