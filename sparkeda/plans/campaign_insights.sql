-- Insight list of the advertising export after dedupe and a mean fill.
WITH t AS (WITH d AS (SELECT DISTINCT * FROM (SELECT "campaign_id", "day", "channel", "campaign_name", CASE WHEN isnan("spend") THEN NULL ELSE "spend" END AS "spend", "impressions", "link_clicks", "conversions", CASE WHEN isnan("conv_value") THEN NULL ELSE "conv_value" END AS "conv_value", CASE WHEN isnan("budget_cap") THEN NULL ELSE "budget_cap" END AS "budget_cap", "currency", "reported_at" FROM ad_campaign_days)) SELECT coalesce(CAST("campaign_id" AS DOUBLE), (SELECT avg("campaign_id") FROM d)) AS "campaign_id", "day", "channel", "campaign_name", coalesce(CAST("spend" AS DOUBLE), (SELECT avg("spend") FROM d)) AS "spend", coalesce(CAST("impressions" AS DOUBLE), (SELECT avg("impressions") FROM d)) AS "impressions", coalesce(CAST("link_clicks" AS DOUBLE), (SELECT avg("link_clicks") FROM d)) AS "link_clicks", coalesce(CAST("conversions" AS DOUBLE), (SELECT avg("conversions") FROM d)) AS "conversions", coalesce(CAST("conv_value" AS DOUBLE), (SELECT avg("conv_value") FROM d)) AS "conv_value", coalesce(CAST("budget_cap" AS DOUBLE), (SELECT avg("budget_cap") FROM d)) AS "budget_cap", "currency", "reported_at" FROM d),
p0 AS (
  SELECT 0 AS i, 1 AS j, 'campaign_id' AS f1, 'spend' AS f2, corr(CAST("spend" AS DOUBLE), CAST("campaign_id" AS DOUBLE)) AS r, regr_count(CAST("spend" AS DOUBLE), CAST("campaign_id" AS DOUBLE)) AS n, var_samp(CASE WHEN "spend" IS NOT NULL THEN CAST("campaign_id" AS DOUBLE) END) AS va, var_samp(CASE WHEN "campaign_id" IS NOT NULL THEN CAST("spend" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 0 AS i, 2 AS j, 'campaign_id' AS f1, 'impressions' AS f2, corr(CAST("impressions" AS DOUBLE), CAST("campaign_id" AS DOUBLE)) AS r, regr_count(CAST("impressions" AS DOUBLE), CAST("campaign_id" AS DOUBLE)) AS n, var_samp(CASE WHEN "impressions" IS NOT NULL THEN CAST("campaign_id" AS DOUBLE) END) AS va, var_samp(CASE WHEN "campaign_id" IS NOT NULL THEN CAST("impressions" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 0 AS i, 3 AS j, 'campaign_id' AS f1, 'link_clicks' AS f2, corr(CAST("link_clicks" AS DOUBLE), CAST("campaign_id" AS DOUBLE)) AS r, regr_count(CAST("link_clicks" AS DOUBLE), CAST("campaign_id" AS DOUBLE)) AS n, var_samp(CASE WHEN "link_clicks" IS NOT NULL THEN CAST("campaign_id" AS DOUBLE) END) AS va, var_samp(CASE WHEN "campaign_id" IS NOT NULL THEN CAST("link_clicks" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 0 AS i, 4 AS j, 'campaign_id' AS f1, 'conversions' AS f2, corr(CAST("conversions" AS DOUBLE), CAST("campaign_id" AS DOUBLE)) AS r, regr_count(CAST("conversions" AS DOUBLE), CAST("campaign_id" AS DOUBLE)) AS n, var_samp(CASE WHEN "conversions" IS NOT NULL THEN CAST("campaign_id" AS DOUBLE) END) AS va, var_samp(CASE WHEN "campaign_id" IS NOT NULL THEN CAST("conversions" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 0 AS i, 5 AS j, 'campaign_id' AS f1, 'conv_value' AS f2, corr(CAST("conv_value" AS DOUBLE), CAST("campaign_id" AS DOUBLE)) AS r, regr_count(CAST("conv_value" AS DOUBLE), CAST("campaign_id" AS DOUBLE)) AS n, var_samp(CASE WHEN "conv_value" IS NOT NULL THEN CAST("campaign_id" AS DOUBLE) END) AS va, var_samp(CASE WHEN "campaign_id" IS NOT NULL THEN CAST("conv_value" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 0 AS i, 6 AS j, 'campaign_id' AS f1, 'budget_cap' AS f2, corr(CAST("budget_cap" AS DOUBLE), CAST("campaign_id" AS DOUBLE)) AS r, regr_count(CAST("budget_cap" AS DOUBLE), CAST("campaign_id" AS DOUBLE)) AS n, var_samp(CASE WHEN "budget_cap" IS NOT NULL THEN CAST("campaign_id" AS DOUBLE) END) AS va, var_samp(CASE WHEN "campaign_id" IS NOT NULL THEN CAST("budget_cap" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 1 AS i, 2 AS j, 'spend' AS f1, 'impressions' AS f2, corr(CAST("impressions" AS DOUBLE), CAST("spend" AS DOUBLE)) AS r, regr_count(CAST("impressions" AS DOUBLE), CAST("spend" AS DOUBLE)) AS n, var_samp(CASE WHEN "impressions" IS NOT NULL THEN CAST("spend" AS DOUBLE) END) AS va, var_samp(CASE WHEN "spend" IS NOT NULL THEN CAST("impressions" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 1 AS i, 3 AS j, 'spend' AS f1, 'link_clicks' AS f2, corr(CAST("link_clicks" AS DOUBLE), CAST("spend" AS DOUBLE)) AS r, regr_count(CAST("link_clicks" AS DOUBLE), CAST("spend" AS DOUBLE)) AS n, var_samp(CASE WHEN "link_clicks" IS NOT NULL THEN CAST("spend" AS DOUBLE) END) AS va, var_samp(CASE WHEN "spend" IS NOT NULL THEN CAST("link_clicks" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 1 AS i, 4 AS j, 'spend' AS f1, 'conversions' AS f2, corr(CAST("conversions" AS DOUBLE), CAST("spend" AS DOUBLE)) AS r, regr_count(CAST("conversions" AS DOUBLE), CAST("spend" AS DOUBLE)) AS n, var_samp(CASE WHEN "conversions" IS NOT NULL THEN CAST("spend" AS DOUBLE) END) AS va, var_samp(CASE WHEN "spend" IS NOT NULL THEN CAST("conversions" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 1 AS i, 5 AS j, 'spend' AS f1, 'conv_value' AS f2, corr(CAST("conv_value" AS DOUBLE), CAST("spend" AS DOUBLE)) AS r, regr_count(CAST("conv_value" AS DOUBLE), CAST("spend" AS DOUBLE)) AS n, var_samp(CASE WHEN "conv_value" IS NOT NULL THEN CAST("spend" AS DOUBLE) END) AS va, var_samp(CASE WHEN "spend" IS NOT NULL THEN CAST("conv_value" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 1 AS i, 6 AS j, 'spend' AS f1, 'budget_cap' AS f2, corr(CAST("budget_cap" AS DOUBLE), CAST("spend" AS DOUBLE)) AS r, regr_count(CAST("budget_cap" AS DOUBLE), CAST("spend" AS DOUBLE)) AS n, var_samp(CASE WHEN "budget_cap" IS NOT NULL THEN CAST("spend" AS DOUBLE) END) AS va, var_samp(CASE WHEN "spend" IS NOT NULL THEN CAST("budget_cap" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 2 AS i, 3 AS j, 'impressions' AS f1, 'link_clicks' AS f2, corr(CAST("link_clicks" AS DOUBLE), CAST("impressions" AS DOUBLE)) AS r, regr_count(CAST("link_clicks" AS DOUBLE), CAST("impressions" AS DOUBLE)) AS n, var_samp(CASE WHEN "link_clicks" IS NOT NULL THEN CAST("impressions" AS DOUBLE) END) AS va, var_samp(CASE WHEN "impressions" IS NOT NULL THEN CAST("link_clicks" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 2 AS i, 4 AS j, 'impressions' AS f1, 'conversions' AS f2, corr(CAST("conversions" AS DOUBLE), CAST("impressions" AS DOUBLE)) AS r, regr_count(CAST("conversions" AS DOUBLE), CAST("impressions" AS DOUBLE)) AS n, var_samp(CASE WHEN "conversions" IS NOT NULL THEN CAST("impressions" AS DOUBLE) END) AS va, var_samp(CASE WHEN "impressions" IS NOT NULL THEN CAST("conversions" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 2 AS i, 5 AS j, 'impressions' AS f1, 'conv_value' AS f2, corr(CAST("conv_value" AS DOUBLE), CAST("impressions" AS DOUBLE)) AS r, regr_count(CAST("conv_value" AS DOUBLE), CAST("impressions" AS DOUBLE)) AS n, var_samp(CASE WHEN "conv_value" IS NOT NULL THEN CAST("impressions" AS DOUBLE) END) AS va, var_samp(CASE WHEN "impressions" IS NOT NULL THEN CAST("conv_value" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 2 AS i, 6 AS j, 'impressions' AS f1, 'budget_cap' AS f2, corr(CAST("budget_cap" AS DOUBLE), CAST("impressions" AS DOUBLE)) AS r, regr_count(CAST("budget_cap" AS DOUBLE), CAST("impressions" AS DOUBLE)) AS n, var_samp(CASE WHEN "budget_cap" IS NOT NULL THEN CAST("impressions" AS DOUBLE) END) AS va, var_samp(CASE WHEN "impressions" IS NOT NULL THEN CAST("budget_cap" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 3 AS i, 4 AS j, 'link_clicks' AS f1, 'conversions' AS f2, corr(CAST("conversions" AS DOUBLE), CAST("link_clicks" AS DOUBLE)) AS r, regr_count(CAST("conversions" AS DOUBLE), CAST("link_clicks" AS DOUBLE)) AS n, var_samp(CASE WHEN "conversions" IS NOT NULL THEN CAST("link_clicks" AS DOUBLE) END) AS va, var_samp(CASE WHEN "link_clicks" IS NOT NULL THEN CAST("conversions" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 3 AS i, 5 AS j, 'link_clicks' AS f1, 'conv_value' AS f2, corr(CAST("conv_value" AS DOUBLE), CAST("link_clicks" AS DOUBLE)) AS r, regr_count(CAST("conv_value" AS DOUBLE), CAST("link_clicks" AS DOUBLE)) AS n, var_samp(CASE WHEN "conv_value" IS NOT NULL THEN CAST("link_clicks" AS DOUBLE) END) AS va, var_samp(CASE WHEN "link_clicks" IS NOT NULL THEN CAST("conv_value" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 3 AS i, 6 AS j, 'link_clicks' AS f1, 'budget_cap' AS f2, corr(CAST("budget_cap" AS DOUBLE), CAST("link_clicks" AS DOUBLE)) AS r, regr_count(CAST("budget_cap" AS DOUBLE), CAST("link_clicks" AS DOUBLE)) AS n, var_samp(CASE WHEN "budget_cap" IS NOT NULL THEN CAST("link_clicks" AS DOUBLE) END) AS va, var_samp(CASE WHEN "link_clicks" IS NOT NULL THEN CAST("budget_cap" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 4 AS i, 5 AS j, 'conversions' AS f1, 'conv_value' AS f2, corr(CAST("conv_value" AS DOUBLE), CAST("conversions" AS DOUBLE)) AS r, regr_count(CAST("conv_value" AS DOUBLE), CAST("conversions" AS DOUBLE)) AS n, var_samp(CASE WHEN "conv_value" IS NOT NULL THEN CAST("conversions" AS DOUBLE) END) AS va, var_samp(CASE WHEN "conversions" IS NOT NULL THEN CAST("conv_value" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 4 AS i, 6 AS j, 'conversions' AS f1, 'budget_cap' AS f2, corr(CAST("budget_cap" AS DOUBLE), CAST("conversions" AS DOUBLE)) AS r, regr_count(CAST("budget_cap" AS DOUBLE), CAST("conversions" AS DOUBLE)) AS n, var_samp(CASE WHEN "budget_cap" IS NOT NULL THEN CAST("conversions" AS DOUBLE) END) AS va, var_samp(CASE WHEN "conversions" IS NOT NULL THEN CAST("budget_cap" AS DOUBLE) END) AS vb FROM t
  UNION ALL SELECT 5 AS i, 6 AS j, 'conv_value' AS f1, 'budget_cap' AS f2, corr(CAST("budget_cap" AS DOUBLE), CAST("conv_value" AS DOUBLE)) AS r, regr_count(CAST("budget_cap" AS DOUBLE), CAST("conv_value" AS DOUBLE)) AS n, var_samp(CASE WHEN "budget_cap" IS NOT NULL THEN CAST("conv_value" AS DOUBLE) END) AS va, var_samp(CASE WHEN "conv_value" IS NOT NULL THEN CAST("budget_cap" AS DOUBLE) END) AS vb FROM t
),
p AS (SELECT i, j, f1, f2, CASE WHEN n < 2 OR va = 0 OR vb = 0 OR va IS NULL OR vb IS NULL OR isnan(r) THEN NULL ELSE r END AS r FROM p0),
cv AS (
  SELECT 0 AS i, 'day' AS col, "day" AS v, count(*) AS n FROM t WHERE "day" IS NOT NULL GROUP BY "day"
  UNION ALL SELECT 1 AS i, 'channel' AS col, "channel" AS v, count(*) AS n FROM t WHERE "channel" IS NOT NULL GROUP BY "channel"
  UNION ALL SELECT 2 AS i, 'campaign_name' AS col, "campaign_name" AS v, count(*) AS n FROM t WHERE "campaign_name" IS NOT NULL GROUP BY "campaign_name"
  UNION ALL SELECT 3 AS i, 'currency' AS col, "currency" AS v, count(*) AS n FROM t WHERE "currency" IS NOT NULL GROUP BY "currency"
),
ins0 AS (
  SELECT 0 AS sec, i AS a, j AS b, CASE WHEN abs(r) > 0.7 THEN 'Strong' WHEN abs(r) > 0.4 THEN 'Moderate' ELSE 'Weak' END AS kind,
         f1 AS column_1, f2 AS column_2, CAST(NULL AS VARCHAR) AS "value", CASE WHEN r > 0 THEN 'Positive' ELSE 'Negative' END AS direction, r AS score
  FROM p WHERE r IS NOT NULL AND abs(r) > 0.1
  UNION ALL SELECT 1 AS sec, i AS a, 0 AS b, 'Category' AS kind, col AS column_1, CAST(NULL AS VARCHAR) AS column_2, v AS "value", CAST(NULL AS VARCHAR) AS direction, CAST(n AS DOUBLE) / (SELECT count(*) FROM t) * 100 AS score
  FROM (SELECT *, row_number() OVER (PARTITION BY i ORDER BY n DESC, v COLLATE "binary") AS rk FROM cv) WHERE rk = 1 AND CAST(n AS DOUBLE) / (SELECT count(*) FROM t) * 100 > 40
),
ins AS (SELECT * FROM ins0
  UNION ALL SELECT 2, 0, 0, 'None', NULL, NULL, NULL, NULL, NULL WHERE NOT EXISTS (SELECT 1 FROM ins0))
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY sec, a, b) AS INTEGER) AS seq, kind, column_1, column_2, "value", direction, score FROM ins)
