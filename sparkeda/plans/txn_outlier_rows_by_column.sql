-- Transactions outside the 1.5-IQR fences, once for each numeric column concerned.
SELECT 'txn_id' AS outlier_column, s.* FROM shop_txn s, (SELECT quantile_cont(txn_id::DOUBLE, 0.25) AS q1, quantile_cont(txn_id::DOUBLE, 0.75) AS q3 FROM shop_txn WHERE (txn_id IS NOT NULL)) f
WHERE (s.txn_id IS NOT NULL) AND (s.txn_id < q1 - 1.5 * (q3 - q1) OR s.txn_id > q3 + 1.5 * (q3 - q1))
UNION ALL
SELECT 'customer_id' AS outlier_column, s.* FROM shop_txn s, (SELECT quantile_cont(customer_id::DOUBLE, 0.25) AS q1, quantile_cont(customer_id::DOUBLE, 0.75) AS q3 FROM shop_txn WHERE (customer_id IS NOT NULL)) f
WHERE (s.customer_id IS NOT NULL) AND (s.customer_id < q1 - 1.5 * (q3 - q1) OR s.customer_id > q3 + 1.5 * (q3 - q1))
UNION ALL
SELECT 'quantity' AS outlier_column, s.* FROM shop_txn s, (SELECT quantile_cont(quantity::DOUBLE, 0.25) AS q1, quantile_cont(quantity::DOUBLE, 0.75) AS q3 FROM shop_txn WHERE (quantity IS NOT NULL)) f
WHERE (s.quantity IS NOT NULL) AND (s.quantity < q1 - 1.5 * (q3 - q1) OR s.quantity > q3 + 1.5 * (q3 - q1))
UNION ALL
SELECT 'unit_price' AS outlier_column, s.* FROM shop_txn s, (SELECT quantile_cont(unit_price::DOUBLE, 0.25) AS q1, quantile_cont(unit_price::DOUBLE, 0.75) AS q3 FROM shop_txn WHERE (unit_price IS NOT NULL AND NOT isnan(unit_price))) f
WHERE (s.unit_price IS NOT NULL AND NOT isnan(s.unit_price)) AND (s.unit_price < q1 - 1.5 * (q3 - q1) OR s.unit_price > q3 + 1.5 * (q3 - q1))
UNION ALL
SELECT 'discount_pct' AS outlier_column, s.* FROM shop_txn s, (SELECT quantile_cont(discount_pct::DOUBLE, 0.25) AS q1, quantile_cont(discount_pct::DOUBLE, 0.75) AS q3 FROM shop_txn WHERE (discount_pct IS NOT NULL AND NOT isnan(discount_pct))) f
WHERE (s.discount_pct IS NOT NULL AND NOT isnan(s.discount_pct)) AND (s.discount_pct < q1 - 1.5 * (q3 - q1) OR s.discount_pct > q3 + 1.5 * (q3 - q1))
UNION ALL
SELECT 'revenue' AS outlier_column, s.* FROM shop_txn s, (SELECT quantile_cont(revenue::DOUBLE, 0.25) AS q1, quantile_cont(revenue::DOUBLE, 0.75) AS q3 FROM shop_txn WHERE (revenue IS NOT NULL AND NOT isnan(revenue))) f
WHERE (s.revenue IS NOT NULL AND NOT isnan(s.revenue)) AND (s.revenue < q1 - 1.5 * (q3 - q1) OR s.revenue > q3 + 1.5 * (q3 - q1))
UNION ALL
SELECT 'cost' AS outlier_column, s.* FROM shop_txn s, (SELECT quantile_cont(cost::DOUBLE, 0.25) AS q1, quantile_cont(cost::DOUBLE, 0.75) AS q3 FROM shop_txn WHERE (cost IS NOT NULL AND NOT isnan(cost))) f
WHERE (s.cost IS NOT NULL AND NOT isnan(s.cost)) AND (s.cost < q1 - 1.5 * (q3 - q1) OR s.cost > q3 + 1.5 * (q3 - q1))
UNION ALL
SELECT 'customer_age' AS outlier_column, s.* FROM shop_txn s, (SELECT quantile_cont(customer_age::DOUBLE, 0.25) AS q1, quantile_cont(customer_age::DOUBLE, 0.75) AS q3 FROM shop_txn WHERE (customer_age IS NOT NULL)) f
WHERE (s.customer_age IS NOT NULL) AND (s.customer_age < q1 - 1.5 * (q3 - q1) OR s.customer_age > q3 + 1.5 * (q3 - q1))
UNION ALL
SELECT 'rating' AS outlier_column, s.* FROM shop_txn s, (SELECT quantile_cont(rating::DOUBLE, 0.25) AS q1, quantile_cont(rating::DOUBLE, 0.75) AS q3 FROM shop_txn WHERE (rating IS NOT NULL AND NOT isnan(rating))) f
WHERE (s.rating IS NOT NULL AND NOT isnan(s.rating)) AND (s.rating < q1 - 1.5 * (q3 - q1) OR s.rating > q3 + 1.5 * (q3 - q1))
