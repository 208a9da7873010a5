-- Headline counts of the deduplicated, median-filled transactions.
WITH t AS (WITH d AS (SELECT DISTINCT * FROM (SELECT "txn_id", "txn_date", "loaded_at", "store_code", "region", "category", "product", "customer_id", "quantity", CASE WHEN isnan("unit_price") THEN NULL ELSE "unit_price" END AS "unit_price", CASE WHEN isnan("discount_pct") THEN NULL ELSE "discount_pct" END AS "discount_pct", CASE WHEN isnan("revenue") THEN NULL ELSE "revenue" END AS "revenue", CASE WHEN isnan("cost") THEN NULL ELSE "cost" END AS "cost", "payment", "channel", "customer_age", CASE WHEN isnan("rating") THEN NULL ELSE "rating" END AS "rating", "returned", "note" FROM shop_txn)) SELECT coalesce(CAST("txn_id" AS DOUBLE), (SELECT quantile_cont("txn_id", 0.5) FROM d)) AS "txn_id", "txn_date", "loaded_at", "store_code", "region", "category", "product", coalesce(CAST("customer_id" AS DOUBLE), (SELECT quantile_cont("customer_id", 0.5) FROM d)) AS "customer_id", coalesce(CAST("quantity" AS DOUBLE), (SELECT quantile_cont("quantity", 0.5) FROM d)) AS "quantity", coalesce(CAST("unit_price" AS DOUBLE), (SELECT quantile_cont("unit_price", 0.5) FROM d)) AS "unit_price", coalesce(CAST("discount_pct" AS DOUBLE), (SELECT quantile_cont("discount_pct", 0.5) FROM d)) AS "discount_pct", coalesce(CAST("revenue" AS DOUBLE), (SELECT quantile_cont("revenue", 0.5) FROM d)) AS "revenue", coalesce(CAST("cost" AS DOUBLE), (SELECT quantile_cont("cost", 0.5) FROM d)) AS "cost", "payment", "channel", coalesce(CAST("customer_age" AS DOUBLE), (SELECT quantile_cont("customer_age", 0.5) FROM d)) AS "customer_age", coalesce(CAST("rating" AS DOUBLE), (SELECT quantile_cont("rating", 0.5) FROM d)) AS "rating", "returned", "note" FROM d)
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(19 AS INTEGER) AS n_columns,
       CAST(coalesce(sum(CAST("txn_id" IS NULL AS BIGINT) + CAST("txn_date" IS NULL AS BIGINT) + CAST("loaded_at" IS NULL AS BIGINT) + CAST("store_code" IS NULL AS BIGINT) + CAST("region" IS NULL AS BIGINT) + CAST("category" IS NULL AS BIGINT) + CAST("product" IS NULL AS BIGINT) + CAST("customer_id" IS NULL AS BIGINT) + CAST("quantity" IS NULL AS BIGINT) + CAST("unit_price" IS NULL AS BIGINT) + CAST("discount_pct" IS NULL AS BIGINT) + CAST("revenue" IS NULL AS BIGINT) + CAST("cost" IS NULL AS BIGINT) + CAST("payment" IS NULL AS BIGINT) + CAST("channel" IS NULL AS BIGINT) + CAST("customer_age" IS NULL AS BIGINT) + CAST("rating" IS NULL AS BIGINT) + CAST("returned" IS NULL AS BIGINT) + CAST("note" IS NULL AS BIGINT)), 0) AS BIGINT) AS missing_cells,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT "txn_id", "txn_date", "loaded_at", "store_code", "region", "category", "product", "customer_id", "quantity", "unit_price", "discount_pct", "revenue", "cost", "payment", "channel", "customer_age", "rating", "returned", "note" FROM t)) AS BIGINT) AS duplicate_rows
FROM t
