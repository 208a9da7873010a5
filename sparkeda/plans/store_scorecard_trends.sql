-- Correlation of each two sales and survey measures over the stores.
WITH txn AS (SELECT DISTINCT * REPLACE (CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price, CASE WHEN isnan(discount_pct) THEN NULL ELSE discount_pct END AS discount_pct, CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS revenue, CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost, CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating) FROM shop_txn),
answers AS (SELECT DISTINCT * FROM survey_responses),
sales AS (SELECT store_code, count(*)::DOUBLE AS sales, sum(revenue) AS revenue, avg(returned::INT) AS return_share, avg(rating) AS rating FROM txn GROUP BY 1),
views AS (SELECT store_code, avg(q_satisfaction) AS satisfaction, avg(q_recommend) AS recommend FROM answers GROUP BY 1),
stores AS (SELECT * FROM sales JOIN views USING (store_code)),
pairs AS (SELECT 'sales' AS m1, 'revenue' AS m2, count(*) FILTER (sales IS NOT NULL AND revenue IS NOT NULL) AS n, corr(sales, revenue) AS r FROM stores
UNION ALL SELECT 'sales' AS m1, 'return_share' AS m2, count(*) FILTER (sales IS NOT NULL AND return_share IS NOT NULL) AS n, corr(sales, return_share) AS r FROM stores
UNION ALL SELECT 'sales' AS m1, 'rating' AS m2, count(*) FILTER (sales IS NOT NULL AND rating IS NOT NULL) AS n, corr(sales, rating) AS r FROM stores
UNION ALL SELECT 'sales' AS m1, 'satisfaction' AS m2, count(*) FILTER (sales IS NOT NULL AND satisfaction IS NOT NULL) AS n, corr(sales, satisfaction) AS r FROM stores
UNION ALL SELECT 'sales' AS m1, 'recommend' AS m2, count(*) FILTER (sales IS NOT NULL AND recommend IS NOT NULL) AS n, corr(sales, recommend) AS r FROM stores
UNION ALL SELECT 'revenue' AS m1, 'return_share' AS m2, count(*) FILTER (revenue IS NOT NULL AND return_share IS NOT NULL) AS n, corr(revenue, return_share) AS r FROM stores
UNION ALL SELECT 'revenue' AS m1, 'rating' AS m2, count(*) FILTER (revenue IS NOT NULL AND rating IS NOT NULL) AS n, corr(revenue, rating) AS r FROM stores
UNION ALL SELECT 'revenue' AS m1, 'satisfaction' AS m2, count(*) FILTER (revenue IS NOT NULL AND satisfaction IS NOT NULL) AS n, corr(revenue, satisfaction) AS r FROM stores
UNION ALL SELECT 'revenue' AS m1, 'recommend' AS m2, count(*) FILTER (revenue IS NOT NULL AND recommend IS NOT NULL) AS n, corr(revenue, recommend) AS r FROM stores
UNION ALL SELECT 'return_share' AS m1, 'rating' AS m2, count(*) FILTER (return_share IS NOT NULL AND rating IS NOT NULL) AS n, corr(return_share, rating) AS r FROM stores
UNION ALL SELECT 'return_share' AS m1, 'satisfaction' AS m2, count(*) FILTER (return_share IS NOT NULL AND satisfaction IS NOT NULL) AS n, corr(return_share, satisfaction) AS r FROM stores
UNION ALL SELECT 'return_share' AS m1, 'recommend' AS m2, count(*) FILTER (return_share IS NOT NULL AND recommend IS NOT NULL) AS n, corr(return_share, recommend) AS r FROM stores
UNION ALL SELECT 'rating' AS m1, 'satisfaction' AS m2, count(*) FILTER (rating IS NOT NULL AND satisfaction IS NOT NULL) AS n, corr(rating, satisfaction) AS r FROM stores
UNION ALL SELECT 'rating' AS m1, 'recommend' AS m2, count(*) FILTER (rating IS NOT NULL AND recommend IS NOT NULL) AS n, corr(rating, recommend) AS r FROM stores
UNION ALL SELECT 'satisfaction' AS m1, 'recommend' AS m2, count(*) FILTER (satisfaction IS NOT NULL AND recommend IS NOT NULL) AS n, corr(satisfaction, recommend) AS r FROM stores)
SELECT m1, m2, n, r, CASE WHEN abs(r) > 0.7 THEN 'Strong' WHEN abs(r) > 0.4 THEN 'Moderate' WHEN abs(r) > 0.1 THEN 'Weak' END,
       CASE WHEN abs(r) > 0.1 THEN CASE WHEN r > 0 THEN 'Positive' ELSE 'Negative' END END FROM pairs
