-- Transactions deduplicated, then rows with any gap dropped.
SELECT DISTINCT * FROM shop_txn WHERE "txn_id" IS NOT NULL AND "txn_date" IS NOT NULL AND "loaded_at" IS NOT NULL AND "store_code" IS NOT NULL AND "region" IS NOT NULL AND "category" IS NOT NULL AND "product" IS NOT NULL AND "customer_id" IS NOT NULL AND "quantity" IS NOT NULL AND "unit_price" IS NOT NULL AND NOT isnan("unit_price") AND "discount_pct" IS NOT NULL AND NOT isnan("discount_pct") AND "revenue" IS NOT NULL AND NOT isnan("revenue") AND "cost" IS NOT NULL AND NOT isnan("cost") AND "payment" IS NOT NULL AND "channel" IS NOT NULL AND "customer_age" IS NOT NULL AND "rating" IS NOT NULL AND NOT isnan("rating") AND "returned" IS NOT NULL AND "note" IS NOT NULL
