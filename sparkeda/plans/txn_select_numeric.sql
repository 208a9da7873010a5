-- Numeric transaction columns, rows unchanged.
SELECT "txn_id", "customer_id", "quantity", "unit_price", "discount_pct", "revenue", "cost", "customer_age", "rating" FROM shop_txn
