-- Advertising numeric gaps filled with column medians.
WITH t AS (SELECT "campaign_id", "day", "channel", "campaign_name", CASE WHEN isnan("spend") THEN NULL ELSE "spend" END AS "spend", "impressions", "link_clicks", "conversions", CASE WHEN isnan("conv_value") THEN NULL ELSE "conv_value" END AS "conv_value", CASE WHEN isnan("budget_cap") THEN NULL ELSE "budget_cap" END AS "budget_cap", "currency", "reported_at" FROM ad_campaign_days) SELECT coalesce(CAST("campaign_id" AS DOUBLE), (SELECT quantile_cont("campaign_id", 0.5) FROM t)) AS "campaign_id", "day", "channel", "campaign_name", coalesce(CAST("spend" AS DOUBLE), (SELECT quantile_cont("spend", 0.5) FROM t)) AS "spend", coalesce(CAST("impressions" AS DOUBLE), (SELECT quantile_cont("impressions", 0.5) FROM t)) AS "impressions", coalesce(CAST("link_clicks" AS DOUBLE), (SELECT quantile_cont("link_clicks", 0.5) FROM t)) AS "link_clicks", coalesce(CAST("conversions" AS DOUBLE), (SELECT quantile_cont("conversions", 0.5) FROM t)) AS "conversions", coalesce(CAST("conv_value" AS DOUBLE), (SELECT quantile_cont("conv_value", 0.5) FROM t)) AS "conv_value", coalesce(CAST("budget_cap" AS DOUBLE), (SELECT quantile_cont("budget_cap", 0.5) FROM t)) AS "budget_cap", "currency", "reported_at" FROM t
