-- Column profile across the four business exports.
SELECT * FROM (WITH t AS (SELECT "txn_id", "txn_date", "loaded_at", "store_code", "region", "category", "product", "customer_id", "quantity", CASE WHEN isnan("unit_price") THEN NULL ELSE "unit_price" END AS "unit_price", CASE WHEN isnan("discount_pct") THEN NULL ELSE "discount_pct" END AS "discount_pct", CASE WHEN isnan("revenue") THEN NULL ELSE "revenue" END AS "revenue", CASE WHEN isnan("cost") THEN NULL ELSE "cost" END AS "cost", "payment", "channel", "customer_age", CASE WHEN isnan("rating") THEN NULL ELSE "rating" END AS "rating", "returned", "note" FROM shop_txn)
  SELECT 'shop_txn' AS table_name, 'txn_id' AS "column", 'bigint' AS data_type, CAST(count("txn_id") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("txn_id") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'shop_txn' AS table_name, 'txn_date' AS "column", 'string' AS data_type, CAST(count("txn_date") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("txn_date") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'shop_txn' AS table_name, 'loaded_at' AS "column", 'timestamp_ntz' AS data_type, CAST(count("loaded_at") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("loaded_at") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'shop_txn' AS table_name, 'store_code' AS "column", 'string' AS data_type, CAST(count("store_code") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("store_code") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'shop_txn' AS table_name, 'region' AS "column", 'string' AS data_type, CAST(count("region") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("region") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'shop_txn' AS table_name, 'category' AS "column", 'string' AS data_type, CAST(count("category") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("category") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'shop_txn' AS table_name, 'product' AS "column", 'string' AS data_type, CAST(count("product") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("product") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'shop_txn' AS table_name, 'customer_id' AS "column", 'bigint' AS data_type, CAST(count("customer_id") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("customer_id") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'shop_txn' AS table_name, 'quantity' AS "column", 'bigint' AS data_type, CAST(count("quantity") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("quantity") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'shop_txn' AS table_name, 'unit_price' AS "column", 'double' AS data_type, CAST(count("unit_price") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("unit_price") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'shop_txn' AS table_name, 'discount_pct' AS "column", 'double' AS data_type, CAST(count("discount_pct") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("discount_pct") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'shop_txn' AS table_name, 'revenue' AS "column", 'double' AS data_type, CAST(count("revenue") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("revenue") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'shop_txn' AS table_name, 'cost' AS "column", 'double' AS data_type, CAST(count("cost") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("cost") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'shop_txn' AS table_name, 'payment' AS "column", 'string' AS data_type, CAST(count("payment") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("payment") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'shop_txn' AS table_name, 'channel' AS "column", 'string' AS data_type, CAST(count("channel") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("channel") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'shop_txn' AS table_name, 'customer_age' AS "column", 'bigint' AS data_type, CAST(count("customer_age") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("customer_age") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'shop_txn' AS table_name, 'rating' AS "column", 'double' AS data_type, CAST(count("rating") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("rating") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'shop_txn' AS table_name, 'returned' AS "column", 'boolean' AS data_type, CAST(count("returned") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("returned") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'shop_txn' AS table_name, 'note' AS "column", 'string' AS data_type, CAST(count("note") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("note") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t)
UNION ALL
SELECT * FROM (WITH t AS (SELECT "emp_id", "full_name", "dept", "job_title", "gender", "age", CASE WHEN isnan("salary") THEN NULL ELSE "salary" END AS "salary", CASE WHEN isnan("bonus") THEN NULL ELSE "bonus" END AS "bonus", CASE WHEN isnan("tenure_years") THEN NULL ELSE "tenure_years" END AS "tenure_years", CASE WHEN isnan("perf_score") THEN NULL ELSE "perf_score" END AS "perf_score", "remote", "hire_date", "manager_id", "office", "termination_date" FROM staff_roster)
  SELECT 'staff_roster' AS table_name, 'emp_id' AS "column", 'bigint' AS data_type, CAST(count("emp_id") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("emp_id") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'staff_roster' AS table_name, 'full_name' AS "column", 'string' AS data_type, CAST(count("full_name") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("full_name") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'staff_roster' AS table_name, 'dept' AS "column", 'string' AS data_type, CAST(count("dept") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("dept") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'staff_roster' AS table_name, 'job_title' AS "column", 'string' AS data_type, CAST(count("job_title") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("job_title") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'staff_roster' AS table_name, 'gender' AS "column", 'string' AS data_type, CAST(count("gender") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("gender") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'staff_roster' AS table_name, 'age' AS "column", 'bigint' AS data_type, CAST(count("age") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("age") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'staff_roster' AS table_name, 'salary' AS "column", 'double' AS data_type, CAST(count("salary") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("salary") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'staff_roster' AS table_name, 'bonus' AS "column", 'double' AS data_type, CAST(count("bonus") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("bonus") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'staff_roster' AS table_name, 'tenure_years' AS "column", 'double' AS data_type, CAST(count("tenure_years") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("tenure_years") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'staff_roster' AS table_name, 'perf_score' AS "column", 'double' AS data_type, CAST(count("perf_score") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("perf_score") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'staff_roster' AS table_name, 'remote' AS "column", 'boolean' AS data_type, CAST(count("remote") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("remote") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'staff_roster' AS table_name, 'hire_date' AS "column", 'string' AS data_type, CAST(count("hire_date") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("hire_date") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'staff_roster' AS table_name, 'manager_id' AS "column", 'bigint' AS data_type, CAST(count("manager_id") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("manager_id") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'staff_roster' AS table_name, 'office' AS "column", 'string' AS data_type, CAST(count("office") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("office") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'staff_roster' AS table_name, 'termination_date' AS "column", 'string' AS data_type, CAST(count("termination_date") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("termination_date") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t)
UNION ALL
SELECT * FROM (WITH t AS (SELECT "campaign_id", "day", "channel", "campaign_name", CASE WHEN isnan("spend") THEN NULL ELSE "spend" END AS "spend", "impressions", "link_clicks", "conversions", CASE WHEN isnan("conv_value") THEN NULL ELSE "conv_value" END AS "conv_value", CASE WHEN isnan("budget_cap") THEN NULL ELSE "budget_cap" END AS "budget_cap", "currency", "reported_at" FROM ad_campaign_days)
  SELECT 'ad_campaign_days' AS table_name, 'campaign_id' AS "column", 'bigint' AS data_type, CAST(count("campaign_id") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("campaign_id") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'ad_campaign_days' AS table_name, 'day' AS "column", 'string' AS data_type, CAST(count("day") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("day") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'ad_campaign_days' AS table_name, 'channel' AS "column", 'string' AS data_type, CAST(count("channel") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("channel") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'ad_campaign_days' AS table_name, 'campaign_name' AS "column", 'string' AS data_type, CAST(count("campaign_name") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("campaign_name") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'ad_campaign_days' AS table_name, 'spend' AS "column", 'double' AS data_type, CAST(count("spend") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("spend") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'ad_campaign_days' AS table_name, 'impressions' AS "column", 'bigint' AS data_type, CAST(count("impressions") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("impressions") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'ad_campaign_days' AS table_name, 'link_clicks' AS "column", 'bigint' AS data_type, CAST(count("link_clicks") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("link_clicks") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'ad_campaign_days' AS table_name, 'conversions' AS "column", 'bigint' AS data_type, CAST(count("conversions") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("conversions") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'ad_campaign_days' AS table_name, 'conv_value' AS "column", 'double' AS data_type, CAST(count("conv_value") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("conv_value") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'ad_campaign_days' AS table_name, 'budget_cap' AS "column", 'double' AS data_type, CAST(count("budget_cap") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("budget_cap") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'ad_campaign_days' AS table_name, 'currency' AS "column", 'string' AS data_type, CAST(count("currency") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("currency") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'ad_campaign_days' AS table_name, 'reported_at' AS "column", 'timestamp_ntz' AS data_type, CAST(count("reported_at") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("reported_at") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t)
UNION ALL
SELECT * FROM (WITH t AS (SELECT "response_id", "submitted_at", "store_code", "language", "age_band", "q_satisfaction", "q_recommend", "q_value", "q_staff", "visit_count", "would_return", "comment" FROM survey_responses)
  SELECT 'survey_responses' AS table_name, 'response_id' AS "column", 'bigint' AS data_type, CAST(count("response_id") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("response_id") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'survey_responses' AS table_name, 'submitted_at' AS "column", 'timestamp_ntz' AS data_type, CAST(count("submitted_at") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("submitted_at") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'survey_responses' AS table_name, 'store_code' AS "column", 'string' AS data_type, CAST(count("store_code") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("store_code") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'survey_responses' AS table_name, 'language' AS "column", 'string' AS data_type, CAST(count("language") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("language") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'survey_responses' AS table_name, 'age_band' AS "column", 'string' AS data_type, CAST(count("age_band") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("age_band") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'survey_responses' AS table_name, 'q_satisfaction' AS "column", 'bigint' AS data_type, CAST(count("q_satisfaction") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("q_satisfaction") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'survey_responses' AS table_name, 'q_recommend' AS "column", 'bigint' AS data_type, CAST(count("q_recommend") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("q_recommend") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'survey_responses' AS table_name, 'q_value' AS "column", 'bigint' AS data_type, CAST(count("q_value") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("q_value") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'survey_responses' AS table_name, 'q_staff' AS "column", 'bigint' AS data_type, CAST(count("q_staff") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("q_staff") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'survey_responses' AS table_name, 'visit_count' AS "column", 'bigint' AS data_type, CAST(count("visit_count") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("visit_count") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'survey_responses' AS table_name, 'would_return' AS "column", 'boolean' AS data_type, CAST(count("would_return") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("would_return") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t
  UNION ALL SELECT 'survey_responses' AS table_name, 'comment' AS "column", 'string' AS data_type, CAST(count("comment") AS BIGINT) AS non_null, round_even((CAST(count(*) - count("comment") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS null_pct FROM t)
