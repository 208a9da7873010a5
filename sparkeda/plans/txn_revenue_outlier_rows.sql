-- Transactions whose revenue lies strictly outside the 1.5-IQR fences.
WITH f AS (SELECT quantile_cont(revenue, 0.25) AS q1, quantile_cont(revenue, 0.75) AS q3 FROM shop_txn WHERE revenue IS NOT NULL AND NOT isnan(revenue))
SELECT s.* FROM shop_txn s, f WHERE NOT isnan(s.revenue) AND (s.revenue < f.q1 - 1.5 * (f.q3 - f.q1) OR s.revenue > f.q3 + 1.5 * (f.q3 - f.q1))
