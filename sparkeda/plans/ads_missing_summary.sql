-- Advertising columns with gaps and the size of each gap.
WITH t AS (SELECT "campaign_id", "day", "channel", "campaign_name", CASE WHEN isnan("spend") THEN NULL ELSE "spend" END AS "spend", "impressions", "link_clicks", "conversions", CASE WHEN isnan("conv_value") THEN NULL ELSE "conv_value" END AS "conv_value", CASE WHEN isnan("budget_cap") THEN NULL ELSE "budget_cap" END AS "budget_cap", "currency", "reported_at" FROM ad_campaign_days)
SELECT * FROM (
  SELECT 'campaign_id' AS "column", CAST(count(*) - count("campaign_id") AS BIGINT) AS missing_count, round_even((CAST(count(*) - count("campaign_id") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS missing_pct FROM t
  UNION ALL SELECT 'day' AS "column", CAST(count(*) - count("day") AS BIGINT) AS missing_count, round_even((CAST(count(*) - count("day") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS missing_pct FROM t
  UNION ALL SELECT 'channel' AS "column", CAST(count(*) - count("channel") AS BIGINT) AS missing_count, round_even((CAST(count(*) - count("channel") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS missing_pct FROM t
  UNION ALL SELECT 'campaign_name' AS "column", CAST(count(*) - count("campaign_name") AS BIGINT) AS missing_count, round_even((CAST(count(*) - count("campaign_name") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS missing_pct FROM t
  UNION ALL SELECT 'spend' AS "column", CAST(count(*) - count("spend") AS BIGINT) AS missing_count, round_even((CAST(count(*) - count("spend") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS missing_pct FROM t
  UNION ALL SELECT 'impressions' AS "column", CAST(count(*) - count("impressions") AS BIGINT) AS missing_count, round_even((CAST(count(*) - count("impressions") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS missing_pct FROM t
  UNION ALL SELECT 'link_clicks' AS "column", CAST(count(*) - count("link_clicks") AS BIGINT) AS missing_count, round_even((CAST(count(*) - count("link_clicks") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS missing_pct FROM t
  UNION ALL SELECT 'conversions' AS "column", CAST(count(*) - count("conversions") AS BIGINT) AS missing_count, round_even((CAST(count(*) - count("conversions") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS missing_pct FROM t
  UNION ALL SELECT 'conv_value' AS "column", CAST(count(*) - count("conv_value") AS BIGINT) AS missing_count, round_even((CAST(count(*) - count("conv_value") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS missing_pct FROM t
  UNION ALL SELECT 'budget_cap' AS "column", CAST(count(*) - count("budget_cap") AS BIGINT) AS missing_count, round_even((CAST(count(*) - count("budget_cap") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS missing_pct FROM t
  UNION ALL SELECT 'currency' AS "column", CAST(count(*) - count("currency") AS BIGINT) AS missing_count, round_even((CAST(count(*) - count("currency") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS missing_pct FROM t
  UNION ALL SELECT 'reported_at' AS "column", CAST(count(*) - count("reported_at") AS BIGINT) AS missing_count, round_even((CAST(count(*) - count("reported_at") AS DOUBLE) / count(*) * 100) * 100, 0) / 100 AS missing_pct FROM t
) WHERE missing_count > 0
